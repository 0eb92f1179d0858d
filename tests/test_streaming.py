"""Streaming jobs end with the batch result after stops and restarts."""

import datetime as dt
import os
import random

from carelake.plans import marts, staging
from carelake.streaming import providers as streams
from tests.compare import spark_rows
from tests.fixtures import PROVIDER_SCHEMA, PROVIDERS

AS_OF = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def arrivals(spark, n_rows=300):
    rnd = random.Random(11)
    rows = list(PROVIDERS)
    for i in range(n_rows):
        state = rnd.choice(["CA", "CA", "CA", "NY", "ca", " TX"])
        rows.append((2000000000 + rnd.randint(0, 150), rnd.choice(["1", "2", "9", None]),
                     rnd.choice(["Org", None]), rnd.choice(["Last", None]), "First", state,
                     rnd.choice(["021391234", "90001", "2139", ""]), rnd.choice(["X1", "X2", None])))
    df = spark.createDataFrame(rows, PROVIDER_SCHEMA)
    return df, [spark.createDataFrame(rows[i::3], PROVIDER_SCHEMA) for i in range(3)]


def test_stage_stream_restarts_without_loss_or_repeats(spark, scratch):
    whole, parts = arrivals(spark)
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    for part in parts:
        part.repartition(2).write.mode("append").parquet(landing)
        streams.stage_provider_stream(spark, landing, table, ckpt, whole.schema, AS_OF, files_per_batch=1)
    # A restart with nothing new changes nothing.
    streams.stage_provider_stream(spark, landing, table, ckpt, whole.schema, AS_OF)
    got = streams.read_staged_table(spark, table)
    assert spark_rows(got) == spark_rows(staging.stage_providers(whole, AS_OF))


def test_by_state_stream_matches_batch_mart(spark, scratch):
    whole, parts = arrivals(spark)
    landing, state, ckpt = (os.path.join(scratch, p) for p in ("landing", "state", "ckpt"))
    for part in parts:
        part.repartition(2).write.mode("append").parquet(landing)
        streams.maintain_providers_by_state(spark, landing, state, ckpt, whole.schema, files_per_batch=2)
    streams.maintain_providers_by_state(spark, landing, state, ckpt, whole.schema)
    got = streams.read_providers_by_state(spark, state)
    assert spark_rows(got) == spark_rows(marts.providers_by_state(staging.stage_providers(whole)))


def _forget_last_commit(checkpoint):
    """Simulate a crash after a batch ran but before its commit was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return os.path.join(commits, last)


def test_replayed_batches_count_once(spark, scratch):
    whole, parts = arrivals(spark)
    landing = os.path.join(scratch, "landing")
    for part in parts:
        part.repartition(2).write.mode("append").parquet(landing)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    streams.stage_provider_stream(spark, landing, table, ckpt, whole.schema, AS_OF, files_per_batch=2)
    forgotten = _forget_last_commit(ckpt)
    streams.stage_provider_stream(spark, landing, table, ckpt, whole.schema, AS_OF, files_per_batch=2)
    assert os.path.exists(forgotten)  # the batch ran again and was committed
    assert spark_rows(streams.read_staged_table(spark, table)) == spark_rows(
        staging.stage_providers(whole, AS_OF))

    state, ckpt2 = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt2")
    streams.maintain_providers_by_state(spark, landing, state, ckpt2, whole.schema, files_per_batch=2)
    forgotten = _forget_last_commit(ckpt2)
    streams.maintain_providers_by_state(spark, landing, state, ckpt2, whole.schema, files_per_batch=2)
    assert os.path.exists(forgotten)
    assert spark_rows(streams.read_providers_by_state(spark, state)) == spark_rows(
        marts.providers_by_state(staging.stage_providers(whole)))


def test_an_unfinished_batch_leaves_the_mart_and_storage_bounded(spark, scratch):
    whole, parts = arrivals(spark)
    landing, state, ckpt = (os.path.join(scratch, p) for p in ("landing", "state", "ckpt"))
    for part in parts * 2:
        part.repartition(2).write.mode("append").parquet(landing)
        streams.maintain_providers_by_state(spark, landing, state, ckpt, whole.schema, files_per_batch=1)
    before = spark_rows(streams.read_providers_by_state(spark, state))
    for kind in ("rollup", "mart"):
        versions = [v for v in os.listdir(os.path.join(state, kind)) if v.startswith("version=")]
        assert len(versions) == streams.VERSIONS
    # A writer that stopped midway has emptied only the folder that is next in turn.
    turn = spark.read.parquet(f"{state}/mart").agg({"batch_id": "max"}).first()[0] + 1
    spark.read.parquet(f"{state}/mart").drop("version").limit(0).write.mode("overwrite").parquet(f"{state}/mart/version={turn % streams.VERSIONS}")
    assert spark_rows(streams.read_providers_by_state(spark, state)) == before


def test_running_state_holds_values_and_not_their_combinations(spark, scratch):
    rows = [(n, "1", None, "Last", "First", "CA", f"900{n % 10}0", f"X{n // 10}") for n in range(100)]
    part = spark.createDataFrame(rows, PROVIDER_SCHEMA)
    for _ in range(2):
        part.write.mode("append").parquet(f"{scratch}/landing")
        streams.maintain_providers_by_state(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt", part.schema)
    assert spark.read.parquet(f"{scratch}/state/rollup/version=1").count() == 10 + 10
    assert [tuple(r) for r in streams.read_providers_by_state(spark, f"{scratch}/state").collect()] == [("CA", 200, 200, 0, 10, 10, 100.0)]
