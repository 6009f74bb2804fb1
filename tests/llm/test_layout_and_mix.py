"""Curve shards, the calibrated mix and the pipeline."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from killboard.llm import curve_shards, mixture


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3)])
def test_the_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.indices((2 ** bits,) * dimensions).reshape(dimensions, -1).T
    place = curve_shards.hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_shards_are_even_gapless_and_prune(spark):
    rows = [(i, f"s{i % 7}", None if i % 11 == 0 else i * 37 % 1000, "clash") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, part string")
    placed = curve_shards.place_on_curve(docs, ["source", "size"])
    found = curve_shards.cut_runs(placed, 10, "doc_id")
    assert found.columns == [*docs.columns, "curve", "shard", "slot"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(10)) and set(sizes.values()) == {100, 101}
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    ranges = curve_shards.shard_ranges(found, ["size"]).collect()
    assert np.mean([r.max_size - r.min_size for r in ranges]) < 700


def test_an_empty_table_has_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    placed = curve_shards.place_on_curve(docs, ["source"])
    assert curve_shards.cut_runs(placed, 4, "doc_id").count() == 0


def test_the_mix_meets_every_marginal(spark):
    cells = spark.createDataFrame(
        [("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20), ("c", "x", 0)],
        "source string, lang string, tokens long")
    share = lambda c, d: spark.createDataFrame(list(d.items()), f"{c} string, share double")
    targets = {"source": {"a": 0.6, "b": 0.4}, "lang": {"x": 0.5, "y": 0.5}}
    raked = mixture.rake(cells, {c: share(c, d) for c, d in targets.items()}, rounds=20)
    for column, want in targets.items():
        sums = raked.groupBy(column).agg(F.sum("share")).collect()
        assert dict(map(tuple, sums)) == pytest.approx(want, abs=1e-3)


def test_raking_goes_on_until_the_shares_settle(spark):
    """Two columns that nearly always agree, so that each pass mends only a little."""
    tokens = [("a", "x", 1_000_000), ("a", "y", 100), ("b", "x", 100), ("b", "y", 1_000_000)]
    cells = spark.createDataFrame(tokens, "source string, lang string, tokens long")
    share = lambda c, d: spark.createDataFrame(list(d.items()), f"{c} string, share double")
    targets = {"source": share("source", {"a": 0.7, "b": 0.3}), "lang": share("lang", {"x": 0.4, "y": 0.6})}
    off = lambda raked: abs(dict(map(tuple, raked.groupBy("source").agg(F.sum("share")).collect()))["a"] - 0.7)
    assert off(mixture.rake(cells, targets, rounds=8)) > 0.05
    assert off(mixture.rake(cells, targets)) < 0.001
    assert mixture.rake(cells.limit(0), targets).count() == 0


def test_documents_are_drawn_by_their_probability(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"),
        F.when(F.col("id") == 7, 0).otherwise(10).alias("tokens"), F.lit("x").alias("probability"),
        F.lit("x").alias("key_source"))
    mixed = mixture.sample_mixture(docs, ["source"], {"source": 0.0})
    assert mixed.columns == ["doc_id", "source", "tokens", "key_source", "probability", "sampled"]
    drawn = dict(map(tuple, mixed.where("sampled").groupBy("source").count().collect()))
    assert drawn[None] == 2000 and abs(drawn["big"] - 2000) < 200
    assert not mixed.where("doc_id = 7").first().sampled
    assert mixture.sample_mixture(docs.limit(0), ["source"], {"source": 0.5}).count() == 0


def test_a_rare_value_changes_little_but_its_own_share(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "a").otherwise("b").alias("source"),
        F.lit(100).alias("tokens"))
    rare = spark.createDataFrame([(-1, None, 10)], "doc_id long, source string, tokens int")
    times = mixture.copies(F.col("doc_id"), F.col("probability"))
    sums = {}
    for name, rows in (("without", docs), ("with", docs.union(rare))):
        mixed = mixture.sample_mixture(rows, ["source"], {"source": 0.5}, share=0.9)
        sums[name] = dict(map(tuple, mixed.groupBy("source").agg(F.sum(times * F.col("tokens")))
                              .collect()))
    power = {"a": 300_000 ** 0.5, "b": 100_000 ** 0.5, None: 10 ** 0.5}
    for name, found in sums.items():
        whole = sum(power[s] for s in found)
        for s, tokens in found.items():
            assert tokens == pytest.approx(360_000 * power[s] / whole, rel=0.05)


def test_each_stage_passes_documents_on(spark, tmp_path):
    text = "plain words number {0} that nobody wrote before {0} times {0} over {0}. Mail a{0}@b.org"
    rows = [(i, text.format(i), "en", f"s{i % 3}", 90) for i in range(60)]  # made up
    rows += [(100 + i, *rows[i][1:]) for i in range(10)] + [(200, None, None, None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(60)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r[0] for r in rows)
    single = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path))
    assert {r.doc_id for r in single.collect()} == {*range(60), 200}
    masked = corpus_pipeline.mask_personal_data(spark, docs, str(tmp_path))
    assert masked.where("text like '%@%'").count() == 0
    for stage in (clean, single, masked):
        assert tuple(stage.columns) == corpus_pipeline.COLUMNS
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} <= {*range(60)}
