"""The whole way from documents to token ids, on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from heldout.llm import byte_pairs


def prose(seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(3, 7))) for _ in range(100))


def test_every_stage_takes_effect_and_clean_texts_stay_whole(spark, tmp_path):
    """Insults, repetition, short texts and near copies go; all other documents come back byte for byte."""
    clean = {i: prose(i) for i in range(60)}
    # Insults made up for the test.
    toxic = {i: f"{prose(i)} you zorgly wumpet zorgly wumpet" for i in range(100, 120)}
    copies = {200: clean[3], 201: f"{clean[4]} again", 202: f"again {clean[4]}"}
    poor = {300: None, 301: "", 302: "too short", 303: "one two three four five six seven eight nine ten " * 20}
    texts = clean | toxic | copies | poor
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], "en", len(t or "")) for i, t in texts.items()],
                                 "doc_id bigint, text string, source string, lang string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    codec = byte_pairs.BytePairCodec(spark, byte_pairs.default_ranks())
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "source", "token_ids"]
    back = {r.doc_id: bytes(r.bytes).decode() for r in out.select("doc_id", codec.decode(F.col("token_ids")).alias("bytes")).collect()}
    assert back == clean
