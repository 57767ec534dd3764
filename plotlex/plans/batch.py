"""Run all five file jobs on one dump as a resumable batch."""

import json
import logging
from contextlib import closing
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plotlex.concurrency import run_concurrently
from plotlex.plans.file_jobs import ALL_JOBS, FileJob, output_folder, quarantine_folder
from plotlex.plans.shared_work import SharedJobCache
from plotlex.sources import paths
from plotlex.sources.dump import FILE_NAMES, Dump
from plotlex.sources.lines import read_lines

log = logging.getLogger(__name__)

# The marker is stored in the output directory, so overwriting the output invalidates it.
# The leading underscore makes readers of the output ignore it.
_SUCCESS_MARKER = "_receipt.json"


def run_batch(
    spark: SparkSession,
    base: str,
    output: str = "output",
    *,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run each job, writing to ``<base>/<output>/<job>``, and return one report row per job.

    Jobs run concurrently, and one failure does not stop the others. A job is skipped if it has
    already completed with the same input files and options, so a restart runs only unfinished jobs
    and new input data reruns only the affected ones. Shared intermediate results are computed
    once; see :class:`plotlex.plans.shared_work.SharedJobCache`.
    """
    dump = Dump(base)
    paths.require_inputs_exist(spark, *map(dump.path, FILE_NAMES))
    options = {"strict": strict, "single_file": single_file}
    with closing(SharedJobCache(spark, dump)) as cache:
        job_runners = [
            partial(
                _run_job_if_needed,
                spark,
                dump,
                job,
                paths.join(output, job.name),
                options,
            )
            for job in map(cache.used_by, ALL_JOBS)
        ]
        reports = run_concurrently(spark, *job_runners)
    return spark.createDataFrame(pa.Table.from_pylist(reports))


def _run_job_if_needed(
    spark: SparkSession, dump: Dump, job: FileJob, output: str, options: dict
) -> dict:
    output_path = output_folder(spark, dump, output)
    marker_path = paths.join(output_path, _SUCCESS_MARKER)
    run_signature = {
        name: paths.fingerprint(spark, dump.path(name)) for name in job.inputs
    } | options
    marker = _read_success_marker(spark, marker_path)
    if marker.get("request") == run_signature:
        log.info("%s is up to date", job.name)
        return marker["report"]
    # Shared DataFrames do not expose their source files, so the writer cannot protect those files.
    for name in job.parsers:
        lines_df = read_lines(spark, dump.path(name))
        paths.check_safe_to_overwrite(lines_df, output_path)
        paths.check_safe_to_overwrite(lines_df, quarantine_folder(dump, output, name))
    report = asdict(job.run(spark, dump.base, output, **options))
    paths.write_note(
        spark, marker_path, json.dumps({"request": run_signature, "report": report})
    )
    return report


def _read_success_marker(spark: SparkSession, path: str) -> dict:
    """Return the parsed marker, or an empty dict if it is missing or only partially written."""
    if not paths.exists(spark, path):
        return {}
    try:
        return json.loads(paths.read_small_file(spark, path))
    except json.JSONDecodeError:
        return {}
