"""Quality rules against plain counting, and the quality model's accuracy."""

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickerlens.llm import quality_model, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_hosts(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, "bad" if i < 60 else "good", "short" if i < 57 else good) for i in range(200)] + [(200, None, good), (201, "rare", None), (202, "rare", good)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs).collect()}
    assert len(kept) == len(rows)
    assert sorted(i for i, k in kept.items() if not k and i >= 57) == [57, 58, 59, 201]  # all of a bad host, but not of a rare one
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_symbols_and_lines(spark):
    good = [f"w{i}" for i in range(80)]
    lines = [" ".join(good[i : i + 8]) for i in range(0, 80, 8)]
    texts = {
        "good": "\n".join(lines),
        "heading again": "\n".join([*lines, lines[0]]),
        "symbols": " ".join(w + "###" for w in good),
        "lines": "\n".join(x for line in lines for x in (line, "read more")),
    }
    docs = spark.createDataFrame([(k, "host", t) for k, t in texts.items()] + [(f"other {i}", "host", texts["good"]) for i in range(20)], "doc_id string, source string, text string")
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert not any(rows[k]["base_failed"] for k in texts)
    assert {k for k, r in rows.items() if not r["kept"]} == {"symbols", "lines"}


def test_host_against_usual(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(f"host{h}", "short" if i < (70 if h == 0 else 10 + h % 5) else good) for h in range(20) for i in range(100)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "source string, text string"))
    assert {r["source"] for r in judged.where("kept").select("source").distinct().collect()} == {f"host{h}" for h in range(1, 20)}


def test_clean_documents_stay(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.judge(docs).join(labels.where("quality = 1"), "doc_id").where("not base_failed")
    assert judged.where("kept").count() == judged.count() > 0


def test_model_on_held_out(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit(docs, labels)
    scored = model.scores(docs).join(labels, "doc_id").where(quality_model.held_out(F.col("doc_id")))
    right = scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_batches_learn_as_well_as_all_examples(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    known = docs.join(labels.where("quality is not null"), "doc_id").select("text", "quality", quality_model.held_out(F.col("doc_id")).alias("out"))
    others, loss = known.where("out").toPandas(), {}
    for batch in (0.1, 1.0):
        score = np.clip(quality_model.QualityModel(known.where("not out"), batch=batch).score_texts(others["text"]), 1e-6, 1 - 1e-6)
        loss[batch] = -np.log(np.where(others["quality"] == 1, score, 1 - score)).mean()
    assert loss[0.1] <= loss[1.0] + 0.005
