"""Report types and the writer shared by jobs with multiple outputs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tenderflow.operators.ranking import Order
from tenderflow.session import run_concurrently
from tenderflow.sources import files
from tenderflow.sources.sinks import sink_parquet

MANIFEST_FILE = "contents.txt"


@dataclass(frozen=True)
class Section:
    """A titled job result and the sort order used to display it."""

    title: str
    rows: DataFrame
    order: Order = ()

    def in_order(self) -> DataFrame:
        return self.rows.orderBy(*self.order) if self.order else self.rows


Report = Mapping[str, Section]


def write_report(report: Report, output_dir: str | None) -> Report:
    """Write each section to `output_dir/NAME.parquet` and return a report backed by those tables.

    The manifest is written last, so it doubles as a success marker. If `output_dir` is None,
    nothing is computed and the report is returned unchanged.
    """
    if output_dir is None:
        return report
    spark = next(iter(report.values())).rows.sparkSession
    writes = (
        partial(sink_parquet, section.rows, files.join(output_dir, f"{name}.parquet"))
        for name, section in report.items()
    )
    stored_dfs = dict(zip(report, run_concurrently(spark, *writes)))
    manifest = "".join(
        f"{number}. {section.title}: {name}.parquet\n"
        for number, (name, section) in enumerate(report.items(), start=1)
    )
    files.write_text(spark, files.join(output_dir, MANIFEST_FILE), manifest)
    return {
        name: replace(section, rows=stored_dfs[name])
        for name, section in report.items()
    }
