"""Validation and reporting queries for provider deliveries."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analytics.deliveries import (
    propose_repairs,
    compute_provider_quality,
    detect_volume_anomalies,
)
from cinetally.jobs.deliveries import (
    gate_deliveries,
    find_malformed_lines,
    report_with_quarantine,
)
from cinetally.plans import sql
from cinetally.sources.scratch import new_scratch_path
from cinetally.sources.tables import load_table


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered line that would fail the report jobs, with the failure reason."""
    return find_malformed_lines(load_table(spark, data_dir, "incoming_lines"))


MALFORMED_LINE_REPORT_SQL = f"""
SELECT line_id, file_name, provider, value, reason
FROM {sql.DELIVERED_LINES} WHERE reason IS NOT NULL
"""


def incoming_reports_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all three reports on the deliveries, quarantining and counting malformed lines."""
    output = output or new_scratch_path(spark, "delivery-reports")
    return report_with_quarantine(load_table(spark, data_dir, "incoming_lines"), output)


INCOMING_REPORTS_SQL = f"""
WITH parsed AS {sql.DELIVERED_MOVIES} {sql.reports("parsed")}
UNION ALL
SELECT 'lines',
       CASE WHEN is_header THEN 'header' WHEN reason IS NULL THEN 'accepted' ELSE 'malformed' END,
       count(*)
FROM {sql.DELIVERED_LINES} GROUP BY 2
"""


def delivery_file_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or reject each delivered file, so that only valid files reach the report jobs."""
    output = output or new_scratch_path(spark, "gate")
    return gate_deliveries(load_table(spark, data_dir, "incoming_lines"), output)


DELIVERY_FILE_GATE_SQL = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (is_header) AS header_count,
       count(*) FILTER (reason IS NULL AND NOT is_header) AS movie_count,
       count(reason) AS malformed_count,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       count(reason) = 0 AS accepted
FROM {sql.DELIVERED_LINES} GROUP BY file_name
"""


def line_repair_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrupt delivered lines that are repairable, each with its proposed fix."""
    return propose_repairs(load_table(spark, data_dir, "incoming_lines"))


_REPAIR_ATTEMPTS = r"""(
    SELECT DISTINCT line_id, file_name, provider, value AS damaged, unnest([
        regexp_replace(value, '^ *(?:"([+-]?\d+)(?:\.0+)?"|([+-]?\d+)(?:\.0+)?) *,', '\1\2,'),
        regexp_replace(value, '^([+-]?\d+);([^;"]*);([^;",]*)$', '\1,"\2",\3'),
        regexp_replace(value, '^([+-]?\d+),"([^"]*),([^",]*)$', '\1,"\2",\3'),
        regexp_replace(value, '^([+-]?\d+),([^",]*, [^"]* \(\d{4}\)),([^",]*)$', '\1,"\2",\3')
    ]) AS value, unnest(['id_format', 'semicolons', 'unclosed_quote', 'unquoted_comma']) AS repair
    FROM incoming_lines)"""
LINE_REPAIR_PROPOSALS_SQL = f"""
SELECT line_id, file_name, provider, damaged AS value, repair, r.value AS repaired_value
FROM {sql.parsed_lines(_REPAIR_ATTEMPTS)} r WHERE r.value <> damaged
"""


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's delivery counts and rates of malformed, undated and late lines."""
    return compute_provider_quality(load_table(spark, data_dir, "incoming_lines"))


PROVIDER_SCORECARD_SQL = f"""
SELECT provider, count(DISTINCT file_name) AS file_count,
       count(DISTINCT file_name) FILTER (reason IS NOT NULL) AS rejected_files,
       count(*) AS line_count, count(reason) / count(*) AS malformed_share,
       count(*) FILTER (sent_at IS NULL) / count(*) AS undated_share,
       count(*) FILTER (received_at > sent_at + INTERVAL 24 HOURS) / count(*) AS late_share
FROM {sql.DELIVERED_LINES} GROUP BY provider
"""


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a provider's line count is an outlier against the preceding 14 days."""
    return detect_volume_anomalies(load_table(spark, data_dir, "incoming_lines"))


DELIVERY_VOLUME_ALERTS_SQL = """
WITH lines AS (
    SELECT DISTINCT line_id, provider, make_timestamp(epoch_us(received_at))::DATE AS day
    FROM incoming_lines),
calendar AS (
    SELECT provider, unnest(generate_series(
        min(day), (SELECT max(day) FROM lines), INTERVAL 1 DAY))::DATE AS day
    FROM lines GROUP BY provider),
history AS (
    SELECT c.provider, c.day, count(line_id) AS n, list(count(line_id)) OVER (
        PARTITION BY c.provider ORDER BY c.day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS before
    FROM calendar c
    LEFT JOIN lines l ON l.provider IS NOT DISTINCT FROM c.provider AND l.day = c.day
    GROUP BY c.provider, c.day)
SELECT provider, day, n, list_avg(before) AS usual_n, if(n > usual_n, 'surge', 'drop') AS finding
FROM history WHERE len(before) = 14 AND abs(n - usual_n) > 3 * list_stddev_pop(before) + 1e-9
"""
