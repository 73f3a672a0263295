"""Expected-result SQL (DuckDB dialect) for the resource-log and run-log reports."""

# Lines parsed as node, CPU percent and memory in MiB; units step by 1024.
_SAMPLES = r"""
parts AS (
  SELECT source, line_no, line,
         line IS NULL OR regexp_full_match(line, '\s*') AS blank,
         string_split(line, ',') AS f
  FROM resource_log),
fields AS (
  SELECT *, regexp_replace(f[2], '%\s*$', '') AS cpu_text,
         CASE WHEN len(string_split(f[3], ' / ')) = 2 THEN string_split(f[3], ' / ')[1] END AS used,
         CASE WHEN len(string_split(f[3], ' / ')) = 2 THEN string_split(f[3], ' / ')[2] END AS lim
  FROM parts),
samples AS (
  SELECT source, line_no,
    CASE WHEN NOT blank THEN f[1] END AS node,
    CASE WHEN NOT blank AND regexp_full_match(cpu_text, '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*')
         THEN CAST(trim(cpu_text) AS DOUBLE) END AS cpu_pct,
    CASE WHEN NOT blank THEN
      CAST(nullif(regexp_extract(used, '^\s*([0-9]+(?:\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*$', 1), '') AS DOUBLE)
      * CASE regexp_extract(used, '^\s*([0-9]+(?:\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*$', 2)
          WHEN 'B' THEN 1.0 / 1048576 WHEN 'KiB' THEN 1.0 / 1024 WHEN 'MiB' THEN 1.0
          WHEN 'GiB' THEN 1024.0 END END AS mem_mib,
    CASE WHEN NOT blank THEN
      CAST(nullif(regexp_extract(lim, '^\s*([0-9]+(?:\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*$', 1), '') AS DOUBLE)
      * CASE regexp_extract(lim, '^\s*([0-9]+(?:\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*$', 2)
          WHEN 'B' THEN 1.0 / 1048576 WHEN 'KiB' THEN 1.0 / 1024 WHEN 'MiB' THEN 1.0
          WHEN 'GiB' THEN 1024.0 END END AS limit_mib
  FROM fields)"""

PARSE_RESOURCE_SAMPLES_SQL = "WITH " + _SAMPLES + "\nSELECT * FROM samples"

RESOURCE_PARSE_ERRORS_SQL = "WITH " + _SAMPLES + r"""
SELECT source, line_no, line, reason FROM (
  SELECT source, line_no, line,
    CASE WHEN blank THEN 'blank'
         WHEN len(f) > 3 THEN 'extra_fields'
         WHEN f[2] IS NULL OR NOT regexp_full_match(f[2], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)%')
           THEN 'bad_cpu'
         WHEN used IS NULL
           OR NOT regexp_full_match(used, '\s*([0-9]+(?:\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*')
           OR NOT regexp_full_match(lim, '\s*([0-9]+(?:\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*')
           THEN 'bad_mem' END AS reason
  FROM fields)
WHERE reason IS NOT NULL"""

PEAK_RESOURCE_USAGE_SQL = "WITH " + _SAMPLES + """
SELECT source, node, count(*) AS samples, max(cpu_pct) AS peak_cpu_pct,
       max(mem_mib) / 1024 AS peak_mem_gib
FROM samples WHERE node IS NOT NULL AND node <> '' GROUP BY ALL"""

RESOURCE_USAGE_SUMMARY_SQL = "WITH " + _SAMPLES + """
SELECT source, node, count(*) AS samples, avg(cpu_pct) AS mean_cpu_pct,
       quantile_disc(cpu_pct, 0.95) AS p95_cpu_pct, avg(mem_mib) / 1024 AS mean_mem_gib,
       max(mem_mib) / 1024 AS peak_mem_gib, max(limit_mib) / 1024 AS limit_gib
FROM samples WHERE node IS NOT NULL GROUP BY ALL"""

RESOURCE_MINUTE_PROFILE_SQL = "WITH " + _SAMPLES + """
SELECT source, node, CAST(floor((k - 1) / 60) AS BIGINT) AS minute, count(*) AS samples,
       avg(cpu_pct) AS mean_cpu_pct, max(mem_mib) / 1024 AS max_mem_gib
FROM (SELECT *, row_number() OVER (PARTITION BY source, node ORDER BY line_no) AS k
      FROM samples WHERE node IS NOT NULL)
GROUP BY 1, 2, 3"""

RUN_LOG_REPORT_SQL = """
SELECT framework, count(*) AS runs, count(*) FILTER (WHERE total_s IS NULL) AS failed_runs,
       CAST(sum(rows) AS BIGINT) AS rows_written,
       avg(rows / total_s) FILTER (WHERE total_s > 0) AS mean_rows_per_s,
       avg(udf_python_s / udf_native_s) FILTER (WHERE udf_native_s > 0
           AND udf_python_s IS NOT NULL) AS mean_udf_ratio,
       max(logged_at) AS last_logged_at
FROM run_log GROUP BY framework"""

RUN_SPEEDUP_SQL = """
SELECT files, spark_runs, ray_runs, spark_median_s, ray_median_s,
       CASE WHEN spark_median_s <> 0 THEN ray_median_s / spark_median_s END AS ratio
FROM (
  SELECT files,
         count(*) FILTER (WHERE framework = 'spark') AS spark_runs,
         count(*) FILTER (WHERE framework = 'ray') AS ray_runs,
         quantile_disc(total_s, 0.5) FILTER (WHERE framework = 'spark') AS spark_median_s,
         quantile_disc(total_s, 0.5) FILTER (WHERE framework = 'ray') AS ray_median_s
  FROM run_log WHERE total_s IS NOT NULL GROUP BY files)"""
