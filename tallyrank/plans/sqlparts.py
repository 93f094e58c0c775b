"""Shared pieces of the DuckDB statements of the expected results kept beside each query.

The expected-result SQL states, independently of the Spark plans, what a query
returns; the tests run it on DuckDB over the same tables and compare.
"""

from __future__ import annotations

from tallyrank.functions.text import WHITESPACE

# WHITESPACE as the body of a SQL string literal.
WS = WHITESPACE.replace("'", "''")

# ASCII decimal number, for DuckDB's regexp_full_match.
DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# Sign and ASCII digits.
INTEGER_RE = r"[+-]?[0-9]+"

# score_lines with key, trimmed value text and reason for every line.
PARSED_SCORES = f"""
parsed AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 1) END AS key,
         CASE WHEN strpos(line, ',') > 0 THEN trim(split_part(line, ',', 2), '{WS}') END AS v
  FROM score_lines
),
classified AS (
  SELECT *,
         CASE WHEN v IS NULL THEN 'no_comma'
              WHEN v = '' THEN 'empty_value'
              WHEN NOT regexp_full_match(v, '{DECIMAL_RE}') THEN 'bad_value'
         END AS reason
  FROM parsed
),
valid AS (
  SELECT line_id, file_name, line_no, key, CAST(v AS DOUBLE) AS value,
         CAST(v AS DECIMAL(38,18)) AS amount
  FROM classified WHERE reason IS NULL
)"""

# news_docs with trimmed headline text, first-marker index and outcome.
HEADLINES = f"""
heads AS (
  SELECT _id, crawled_at, head.text AS raw_text, trim(head.text, '{WS}') AS t
  FROM news_docs
),
marked AS (
  SELECT *, CASE WHEN t IS NULL THEN NULL ELSE strpos(t, '省') - 1 END AS p
  FROM heads
),
outcomes AS (
  SELECT *,
         CASE WHEN t IS NULL THEN 'null_text'
              WHEN p < 0 THEN 'no_marker'
              WHEN p < 2 THEN 'short_prefix'
              ELSE 'accepted' END AS outcome,
         CASE WHEN p >= 2 THEN substr(t, p - 1, 3) END AS province
  FROM marked
)"""

# list_lines split into headers (with parsed K) and trimmed values.
LISTS = f"""
hdr AS (
  SELECT list_id, line AS header, trim(line, '{WS}') AS h
  FROM list_lines WHERE line_no = 0
),
headers AS (
  SELECT list_id, header,
         CASE WHEN regexp_full_match(h, '{INTEGER_RE}') THEN CAST(h AS BIGINT) END AS k
  FROM hdr
),
vals AS (
  SELECT list_id, line_no, line_no - 1 AS pos, trim(line, '{WS}') AS value
  FROM list_lines WHERE line_no > 0
),
accepted AS (
  SELECT list_id, k FROM headers WHERE k >= 0
)"""
