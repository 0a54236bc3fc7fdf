"""The corpus pipeline on a small folder of tables; its insults and credentials are made up."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(2)
    text = lambda: " ".join("".join(draw.choices("aeionrst", k=draw.randint(3, 7))) for _ in range(40))
    texts = [text() + " grumbleface" * (k % 4 == 0) for k in range(300)]
    item = " ".join(text().split()[:20])
    texts += [texts[1], text() + " " + item, text() + ' token = "0123456789abcdef0123"', None]
    for name, rows, schema in (
        ("documents", [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(k, 1, int(k % 4 == 0)) for k in range(300)], "doc_id long, quality int, toxic int"),
        ("benchmark", [(0, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {k for k in range(0, 300, 4)} & set(found)
    assert len({k for k in range(300) if k % 4} - set(found)) <= 10
    assert 300 not in found and 301 not in found and found[303] == ""
    assert "[SECRET]" in found[302] and "0123456789" not in found[302]
