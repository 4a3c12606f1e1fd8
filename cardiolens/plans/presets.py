"""Dashboard datasets for every saved filter preset at once.

Each patient row carries the list of presets it meets, computed in one pass;
every dataset expands that list inside its own scan pipeline and groups with
``preset_id`` as leading key, instead of running one job per preset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.config import ensure_checkpoint_dir
from cardiolens.operators.filters import explode_membership, preset_membership, tag_presets
from cardiolens.operators.lookup import sized_broadcast
from cardiolens.plans import dashboard

KPI_COLUMNS = ("total_patients", "disease_prevalence", "avg_age", "high_risk_patients")


def kpi_for_tagged(tagged: DataFrame, presets: DataFrame) -> DataFrame:
    """Headline numbers per preset; a preset selecting nobody gives (0, null, null, 0)."""
    kpis = dashboard.kpi_summary(tagged, by=["preset_id"])
    ids = sized_broadcast(presets.select("preset_id"))
    return ids.join(kpis, "preset_id", "left").select(
        "preset_id",
        F.coalesce("total_patients", F.lit(0)).cast("bigint").alias("total_patients"),
        "disease_prevalence",
        "avg_age",
        F.coalesce("high_risk_patients", F.lit(0)).cast("bigint").alias("high_risk_patients"),
    )


def kpi_by_preset(patients: DataFrame, presets: DataFrame) -> DataFrame:
    """Headline numbers per preset; the preset join streams into the partial aggregate, nothing is stored."""
    return kpi_for_tagged(tag_presets(patients, presets), presets)


def refresh_datasets(
    patients: DataFrame, presets: DataFrame, out_dir: str, parallel: int = 4, replace: bool = False
) -> DataFrame:
    """Write all eleven dashboard datasets for every preset under ``out_dir`` and report their sizes.

    The patients' preset lists are computed once and checkpointed (one row per
    patient, not one per preset) and shared by all datasets.
    The datasets are independent, so up to ``parallel`` of them are written as
    concurrent Spark jobs.  With ``replace`` each dataset replaces its earlier
    output; otherwise an existing dataset folder is an error.  Returns (preset_id, dataset, row_count) for every
    preset and dataset.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = patients.sparkSession
    ensure_checkpoint_dir(spark)
    members = preset_membership(patients, presets).checkpoint(eager=True)
    tagged = explode_membership(members)

    def write(name: str) -> DataFrame:
        if name == "kpi_summary":
            frame = kpi_for_tagged(tagged, presets)
        else:
            frame = dashboard.build_dataset(name, tagged, by=["preset_id"])
        path = f"{out_dir}/{name}"
        frame.write.mode("overwrite" if replace else "errorifexists").parquet(path)
        written = spark.read.parquet(path).groupBy("preset_id").agg(F.count(F.lit(1)).alias("row_count"))
        return written.withColumn("dataset", F.lit(name))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write, dashboard.DATASETS))
    sizes = counts[0]
    for c in counts[1:]:
        sizes = sizes.unionByName(c)
    grid = presets.select("preset_id", F.explode(F.array(*[F.lit(n) for n in dashboard.DATASETS])).alias("dataset"))
    return grid.join(sizes, ["preset_id", "dataset"], "left").select(
        "preset_id", "dataset", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
