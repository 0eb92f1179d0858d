"""Releases of the marts: every build in a folder of its own, opened by location.

A build becomes a release when one small file, its manifest, appears beside the
others; it is written last, and whole. So readers see all marts of a complete
release before, during and after a build, and a build that stops leaves no trace
but a folder that nothing names. The release with the newest manifest is current.

:func:`refresh_release` makes a release from an earlier one and what changed since.
The provider rollup that each build keeps tells what did: it is subtracted from the
new one, and only groups of a mart with a difference are computed again.

Folders of replaced releases stay, for readers that are still at them; remove them
when storage is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.joins import bounded_broadcasts
from carelake.plans import marts, publish
from carelake.plans.staging import AsOf, stage_providers

MANIFESTS = "manifests"
DIRECTORY = "mart_provider_directory"


@dataclass
class Release:
    """A complete build: its name, folder, marts, and whether it is the current one."""

    name: str
    root: str
    marts: dict[str, DataFrame]
    is_current: bool

    def register(self) -> None:
        """Make the marts readable by SQL in this session under their names."""
        for name, df in self.marts.items():
            df.createOrReplaceTempView(name)


def _path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _manifests(spark: SparkSession, location: str) -> list[dict]:
    """All manifests at ``location``, oldest first."""
    files, folder = _path(spark, f"{location}/{MANIFESTS}")
    if not files.exists(folder):
        return []
    found = []
    for status in files.listStatus(folder):
        if not status.getPath().getName().startswith("_"):
            stream = files.open(status.getPath())
            try:
                found.append(json.loads(bytes(stream.readAllBytes()).decode()))
            finally:
                stream.close()
    return sorted(found, key=lambda m: m["number"])


def _complete(spark: SparkSession, location: str, release: str, build: str, names: Sequence[str]) -> None:
    """Make a finished build the current release. If another one is completed at
    the same moment, it takes the next number."""
    number = max((m["number"] for m in _manifests(spark, location)), default=0)
    files, folder = _path(spark, f"{location}/{MANIFESTS}")
    files.mkdirs(folder)
    _, draft = _path(spark, f"{location}/{MANIFESTS}/_{uuid.uuid4().hex}")
    while True:
        number += 1
        _, manifest = _path(spark, f"{location}/{MANIFESTS}/{number:012d}.json")
        if files.exists(manifest):
            continue
        stream = files.create(draft, True)
        stream.write(bytearray(json.dumps({"number": number, "release": release, "build": build, "marts": list(names)}).encode()))
        stream.close()
        if files.rename(draft, manifest):
            return


def _new_build() -> str:
    return f"builds/{uuid.uuid4().hex}"


def publish_release(spark: SparkSession, raw: Mapping[str, DataFrame], location: str, release: str,
                    as_of: AsOf = None, names: Sequence[str] = marts.MART_NAMES) -> None:
    """Build the named marts from the raw tables and make them the current release.
    A release published again replaces the one of that name."""
    location = location.rstrip("/")
    build = _new_build()
    publish.store_marts(spark, raw, f"{location}/{build}", as_of, names)
    _complete(spark, location, release, build, names)


def releases(spark: SparkSession, location: str) -> dict[str, Release]:
    """All releases at ``location`` by name, in the order of their completion."""
    location = location.rstrip("/")
    newest = {}
    for manifest in _manifests(spark, location):
        newest.pop(manifest["release"], None)
        newest[manifest["release"]] = manifest
    out = {}
    for i, (name, manifest) in enumerate(newest.items(), 1):
        root = f"{location}/{manifest['build']}"
        stored = {m: publish.read_directory(spark, f"{root}/marts/{m}") if m == DIRECTORY
                  else spark.read.parquet(f"{root}/marts/{m}") for m in manifest["marts"]}
        out[name] = Release(name, root, stored, i == len(newest))
    return out


def open_release(spark: SparkSession, location: str, release: str | None = None) -> Release:
    """The named release, or the current one, as tables and as names for SQL."""
    found = releases(spark, location)
    if not found or release not in (None, *found):
        raise LookupError(f"no release {release or ''} at {location}")
    opened = found[release] if release is not None else list(found.values())[-1]
    opened.register()
    return opened


def release_counts(spark: SparkSession, location: str) -> DataFrame:
    """One row per release and mart with the rows read back."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(r.name).alias("release"), F.lit(name).alias("mart_name"), "row_count", F.lit(r.is_current).alias("is_current"))
              for r in releases(spark, location).values() for name, df in r.marts.items()]
    out = counts[0] if counts else spark.createDataFrame(
        [], "release string, mart_name string, row_count bigint, is_current boolean")
    for c in counts[1:]:
        out = out.union(c)
    return out


def rollup_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Combinations whose number of provider rows differs between two rollups."""
    signed = before.select(*marts.ROLLUP_KEYS, (-F.col("rows")).alias("rows")).unionByName(after.select(*marts.ROLLUP_KEYS, "rows"))
    return signed.groupBy(*marts.ROLLUP_KEYS).agg(F.sum("rows").alias("rows")).where("rows <> 0")


def _matching(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose values of the columns of ``keys``, NULLs included, are
    among them (``left_semi``) or not (``left_anti``)."""
    renamed = keys.distinct().toDF(*[f"_{c}" for c in keys.columns])
    same = F.lit(True)
    for c in keys.columns:
        same = same & df[c].eqNullSafe(renamed[f"_{c}"])
    return df.join(bounded_broadcasts(renamed)[0], same, how)


def refresh_release(spark: SparkSession, providers: DataFrame, location: str, release: str, as_of: AsOf = None,
                    earlier: str | None = None) -> Release:
    """Bring the marts of the ``earlier`` release (by default the current one) up to
    the raw ``providers`` of a new one, and make them the current release.

    Specialties, crosswalk and counties are those of the earlier release; publish
    anew when they change. Each mart equals its full build. The directory, if the
    earlier release has one, is written whole.
    """
    location = location.rstrip("/")
    old = open_release(spark, location, earlier)
    build = _new_build()
    root = f"{location}/{build}"

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/staging/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/staging/{name}")

    stored = {n: keep(spark.read.parquet(f"{old.root}/staging/{n}"), n) for n in publish.STAGED_FOR_MARTS[1:]}
    stored["stg_providers"] = keep(stage_providers(providers, as_of), "stg_providers")
    rollup = keep(marts.provider_rollup(stored["stg_providers"]), "provider_rollup")
    changes = keep(rollup_changes(spark.read.parquet(f"{old.root}/staging/provider_rollup"), rollup), "rollup_changes")
    taxonomy, counties, census = bounded_broadcasts(*(stored[n] for n in publish.STAGED_FOR_MARTS[1:]))

    # For each mart the groups with a change, and the combinations that make them up.
    states = changes.select("state")
    places = changes.join(counties, "zip_code").select("state", "county_fips").distinct()
    zips = places.join(counties, "county_fips").select("state", "zip_code")
    names = taxonomy.where("classification IS NOT NULL").select(
        "taxonomy_code", F.col("classification").alias("specialty_classification"), F.col("display_name").alias("specialty_name"))
    fields = changes.join(names, "taxonomy_code").select("state", "specialty_classification", "specialty_name").distinct()
    codes = fields.alias("f").join(names.alias("n"), (F.col("f.specialty_classification") == F.col("n.specialty_classification"))
                                   & F.col("f.specialty_name").eqNullSafe(F.col("n.specialty_name"))).select("f.state", "n.taxonomy_code")
    place, field = _matching(rollup, zips, "left_semi"), _matching(rollup, codes, "left_semi")
    partial = {
        "mart_providers_by_state": (states, marts.providers_by_state(_matching(rollup, states, "left_semi"), sort=False)),
        "mart_providers_by_county": (places, marts.providers_by_county(place, counties, sort=False, max_rows=0)),
        "mart_providers_by_geography": (places, marts.providers_by_geography(place, counties, census, sort=False, max_rows=0)),
        "mart_specialty_distribution": (fields, marts.specialty_distribution(field, taxonomy, sort=False, max_rows=0)),
    }
    for name, before in old.marts.items():
        if name in partial:
            changed, again = partial[name]
            df = _matching(before, changed, "left_anti").unionByName(again)
        elif name == DIRECTORY:
            df = marts.provider_directory(stored["stg_providers"], taxonomy, counties, census, sort=False, max_rows=0)
        else:
            df = marts.provider_summary(rollup, as_of)
        publish.write_mart(name, df, f"{root}/marts/{name}", stored["stg_providers"].count() if name == DIRECTORY else 0)
    _complete(spark, location, release, build, list(old.marts))
    return open_release(spark, location, release)


def total_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` (providers by state) with ``total_change`` since ``before``."""
    totals = before.select(F.col("state").alias("_state"), F.col("total_providers").alias("_total"))
    return (after.join(totals, after["state"].eqNullSafe(totals["_state"]), "left")
            .withColumn("total_change", F.col("total_providers") - F.coalesce("_total", F.lit(0))).drop("_state", "_total"))
