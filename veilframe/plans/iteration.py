"""Iterate a DataFrame transformation until convergence, or accumulate rows across iterations."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from veilframe.plans.workspace import create_temp_dir
from veilframe.sources.files import Files

Metrics = Mapping[str, object]


def unchanged(before: Metrics | None, after: Metrics) -> bool:
    return before == after


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    metric_exprs: Mapping[str, Column],
    has_converged: Callable[[Metrics | None, Metrics], bool] = unchanged,
) -> DataFrame:
    """Apply ``step(state, iteration)``, counting from 1, until ``has_converged(previous_metrics, metrics)``.

    Each state is written to the checkpoint directory, which truncates lineage, survives executor loss and gives the
    next step's joins accurate size statistics. Metrics are observed during the write. Only the latest state is kept.
    """
    spark = state.sparkSession
    temp_dir = create_temp_dir(spark, "iteration")
    fs = Files(spark, temp_dir)
    previous_metrics = None
    for iteration in count():
        state, metrics = _checkpoint_with_metrics(
            state, f"{temp_dir}/{iteration}", metric_exprs
        )
        if iteration:
            fs.remove(f"{temp_dir}/{iteration - 1}")
        if has_converged(previous_metrics, metrics):
            return state
        previous_metrics = metrics
        state = step(state, iteration + 1)


class AppendOnlyTable:
    """Table in the checkpoint directory that accumulates rows across iterations. Rows are never rewritten."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark, self._schema = spark, schema
        self._folder = create_temp_dir(spark, "ledger")
        self._numbers = count()

    def append(self, df: DataFrame) -> DataFrame | None:
        """Append ``df`` and return the stored rows, which have accurate size statistics, or None if it is empty."""
        batch, metrics = _checkpoint_with_metrics(
            df, f"{self._folder}/{next(self._numbers)}", {"rows": F.count("*")}
        )
        return batch if metrics["rows"] else None

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def _checkpoint_with_metrics(
    df: DataFrame, path: str, metric_exprs: Mapping[str, Column]
) -> tuple[DataFrame, Metrics]:
    observation = Observation()
    df.observe(
        observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
    ).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get
