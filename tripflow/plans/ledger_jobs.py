"""Grouping jobs over headerless ledger lines (``grouping_lines``).

Parameters throughout: key field 3 (an account number), value field 2 (an
amount). Lines with fewer than 3 fields are skipped; a non-integer key or value
fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import grouping
from tripflow.operators.balances import account_balances
from tripflow.schemas import LEDGER_SCHEMA
from tripflow.session import run_id, stage_table, work_root
from tripflow.sources import store
from tripflow.sources.ledger import account_entries, key_value_pairs
from tripflow.sources.split_table import SplitTable
from tripflow.sources.tables import read_table, stream_path
from tripflow.streaming.ledger_sums import start_ledger_sums

KEY_FIELD = 3
VALUE_FIELD = 2
RESULT_SCHEMA = "`group` BIGINT, `value` BIGINT"
STATS_SCHEMA = "`group` BIGINT, n_lines BIGINT, total BIGINT, lowest BIGINT, highest BIGINT"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grouping_lines")


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_value_pairs(_lines(spark, base_dir), KEY_FIELD, VALUE_FIELD)


def grouping_job(lines: DataFrame, out_root: str, fn: str = "sum",
                 key_field: int = KEY_FIELD, value_field: int = VALUE_FIELD) -> DataFrame:
    """Aggregate ``fn`` of the value field per key and publish it as JSON Lines.

    The result replaces any earlier one at ``out_root`` as a new committed run;
    if a line fails the integer check the job fails before committing, so no
    result is written. Returns the published rows.
    """
    grouping.aggregate_expr(fn)
    result = grouping.group_aggregate(key_value_pairs(lines, key_field, value_field), fn)
    path = store.publish(result, out_root, fmt="json")
    return lines.sparkSession.read.schema(RESULT_SCHEMA).json(path)


def csv_groupby_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out_root = store.default_root(spark, "ledger-sums")
    return grouping_job(_lines(spark, base_dir), out_root, "sum")


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return grouping.group_aggregate(_pairs(spark, base_dir), "count")


def group_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return grouping.group_aggregate(_pairs(spark, base_dir), "min")


def group_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return grouping.group_aggregate(_pairs(spark, base_dir), "max")


def group_all_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return grouping.group_stats(_pairs(spark, base_dir))


def ledger_key_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger keys per line-count bucket, to see how skewed the input is."""
    return grouping.key_histogram(_pairs(spark, base_dir))


def grouping_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return grouping.line_audit(_lines(spark, base_dir), KEY_FIELD, VALUE_FIELD)


def ledger_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing and lowest balance per account and currency, with the record that led to the lowest."""
    return account_balances(account_entries(_lines(spark, base_dir)))


# ----------------------------------------------------- incremental refresh

def stored_stats(spark: SparkSession, stats_root: str) -> SplitTable:
    """The per-key stats kept at ``stats_root``, split by key."""
    return SplitTable(spark, f"{stats_root}/stats", STATS_SCHEMA, ["group"], parts=64)


def fold_ledger_files(spark: SparkSession, stats_root: str, lines: DataFrame) -> DataFrame:
    """Fold the ledger files in ``lines`` that are new into the stored per-key stats; return the stats.

    Only the parts of the stats that hold a key of the new lines are rewritten. A file is noted
    before its lines are folded in, together with the number of the change that brings them. So
    a file counts once, also after a crash; then the next call must bring the file again.
    """
    stats = stored_stats(spark, stats_root)
    files = SplitTable(spark, f"{stats_root}/files", "src_file STRING, step BIGINT", ["src_file"], parts=1)
    done = files.read().where(F.col("step") <= stats.step).select("src_file")
    todo = stage_table(lines.select("src_file").distinct().join(done, "src_file", "left_anti"), "new-ledger-files")
    missing = files.read().where(F.col("step") > stats.step).join(todo, "src_file", "left_anti").first()
    if missing is not None:
        raise ValueError(f"an earlier call was interrupted; ledger file {missing['src_file']} must be folded in again")
    if not todo.isEmpty():
        step = max(files.step, stats.step) + 1
        files.append(step, todo.withColumn("step", F.lit(step).cast("bigint")))
        new = key_value_pairs(lines.join(todo, "src_file", "left_semi"), KEY_FIELD, VALUE_FIELD)
        stats.merge(step, stage_table(grouping.group_stats(new), "new-ledger-stats"), grouping.merge_stats)
    return stats.read()


def group_merge_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the stats of every file but the last (by name), then fold in the last."""
    lines = _lines(spark, base_dir)
    last = lines.agg(F.max("src_file")).scalar()
    stats_root = f"{store.default_root(spark, 'ledger-stats')}/{run_id()}"
    fold_ledger_files(spark, stats_root, lines.where(F.col("src_file") != last))
    return fold_ledger_files(spark, stats_root, lines)


# --------------------------------------------------------------- streaming

def ledger_sums_stream(spark: SparkSession, source_dir: str, checkpoint: str, out_root: str,
                       file_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ledger-sum stream over the Parquet ledger files of ``source_dir``
    (those matching ``file_glob``) until it has caught up.

    Each micro-batch publishes the whole result, so a batch takes all files that wait, unless
    ``max_files_per_trigger`` sets a limit. Otherwise the work would grow with files times keys.
    Returns the current published result. Calling it again with the same
    checkpoint resumes where the previous run stopped and reads only new files.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    query = start_ledger_sums(lines, checkpoint, out_root, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    result = store.read_current(spark, out_root)
    return result if result is not None else spark.createDataFrame([], RESULT_SCHEMA)


def group_sum_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    rid = run_id()
    root = work_root(spark)
    return ledger_sums_stream(
        spark,
        stream_path(base_dir, "grouping_lines"),
        f"{root}/streams/ledger-sums-{rid}",
        f"{store.default_root(spark, 'ledger-sums-live')}/{rid}",
    )


# Plain SQL statements of the same results over a view ``grouping_lines``.
_LEDGER_PAIRS_SQL = """WITH pieces AS (SELECT string_split(line, ',') AS p FROM grouping_lines),
pairs AS (SELECT CAST(p[3] AS BIGINT) AS g, CAST(p[2] AS BIGINT) AS v FROM pieces WHERE len(p) >= 3)"""

GROUP_SUM_SQL = f"""{_LEDGER_PAIRS_SQL}
SELECT g AS "group", CAST(sum(v) AS BIGINT) AS value FROM pairs GROUP BY g"""

GROUP_COUNT_SQL = f"""{_LEDGER_PAIRS_SQL}
SELECT g AS "group", CAST(count(v) AS BIGINT) AS value FROM pairs GROUP BY g"""

LEDGER_KEY_HISTOGRAM_SQL = f"""{_LEDGER_PAIRS_SQL},
sizes AS (SELECT count(v) AS n FROM pairs GROUP BY g),
buckets AS (SELECT 1 AS lines_from, 1 AS lines_to UNION ALL SELECT 2, 9
            UNION ALL SELECT CAST(pow(10, i) AS BIGINT), CAST(pow(10, i + 1) AS BIGINT) - 1 FROM range(1, 15) r(i))
SELECT CAST(lines_from AS BIGINT) AS lines_from, CAST(lines_to AS BIGINT) AS lines_to, CAST(count(*) AS BIGINT) AS keys
FROM sizes JOIN buckets ON n BETWEEN lines_from AND lines_to GROUP BY lines_from, lines_to"""

GROUP_MIN_SQL = f"""{_LEDGER_PAIRS_SQL}
SELECT g AS "group", min(v) AS value FROM pairs GROUP BY g"""

GROUP_MAX_SQL = f"""{_LEDGER_PAIRS_SQL}
SELECT g AS "group", max(v) AS value FROM pairs GROUP BY g"""

GROUP_ALL_STATS_SQL = f"""{_LEDGER_PAIRS_SQL}
SELECT g AS "group", CAST(count(v) AS BIGINT) AS n_lines, CAST(sum(v) AS BIGINT) AS total,
       min(v) AS lowest, max(v) AS highest
FROM pairs GROUP BY g"""

GROUPING_LINE_AUDIT_SQL = """WITH pieces AS (SELECT src_file, string_split(line, ',') AS p FROM grouping_lines),
marked AS (
  SELECT src_file, len(p) < 3 AS short,
         coalesce(regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
              AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL, false) AS good
  FROM pieces
)
SELECT src_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE short) AS BIGINT) AS short_lines,
       CAST(count(*) FILTER (WHERE NOT short AND NOT good) AS BIGINT) AS bad_lines,
       CAST(count(*) FILTER (WHERE NOT short AND good) AS BIGINT) AS used_lines
FROM marked GROUP BY src_file"""

LEDGER_BALANCES_SQL = """WITH pieces AS (SELECT string_split(line, ',') AS p FROM grouping_lines),
steps AS (
  SELECT CAST(p[3] AS BIGINT) AS account, p[4] AS currency, CAST(p[1] AS BIGINT) AS record, sum(CAST(p[2] AS BIGINT)) AS amount
  FROM pieces WHERE len(p) >= 3 GROUP BY ALL
),
running AS (SELECT *, sum(amount) OVER (PARTITION BY account, currency ORDER BY record) AS balance FROM steps)
SELECT account, currency, CAST(arg_max(balance, record) AS BIGINT) AS closing_balance,
       CAST(min(balance) AS BIGINT) AS lowest_balance, arg_min(record, (balance, record)) AS lowest_record
FROM running GROUP BY account, currency"""
