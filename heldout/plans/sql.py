"""SQL statements of what the jobs return, as plain DuckDB queries over the input tables.

Each constant states, in SQL, what one job returns when the tables are
registered as views under their own names (``ngram_lines``,
``ngram_counts``, ...). The test suite runs them in DuckDB and compares the
rows with the Spark jobs. They are specifications, not the implementation:
the Spark jobs never run this text.
"""

from __future__ import annotations

from heldout.functions.stopwords import DEFAULT_STOPWORDS

STOPWORD_LIST = "[" + ", ".join("'" + w + "'" for w in DEFAULT_STOPWORDS) + "]"

# An n-gram is kept when it starts with an ASCII letter and has no line break.
LEADING_LATIN = r"[a-zA-Z][^\r\n\x{85}\x{2028}\x{2029}]*"
LEADING_HEBREW = r"[\x{05D0}-\x{05EA}][^\r\n\x{85}\x{2028}\x{2029}]*"
ASCII_INTEGER = r"[+-]?[0-9]+"

# Distinct raw lines with their TAB fields and the n-gram's three parts.
LINE_FIELDS = f"""
lines AS (
  SELECT shard, line_key, any_value(value) AS value FROM ngram_lines GROUP BY shard, line_key),
fields AS (
  SELECT shard, line_key, value, string_split(value, chr(9)) AS fl FROM lines),
parsed AS (
  SELECT shard, line_key, value, fl[1] AS ngram, fl[2] AS year_text, fl[3] AS count_text,
         len(fl) AS n_fields, string_split(rtrim(fl[1], ' '), ' ') AS parts
  FROM fields),
kept AS (
  SELECT *, parts[1] AS w1, parts[2] AS w2, parts[3] AS w3,
         CASE WHEN regexp_full_match(coalesce(count_text, ''), '{ASCII_INTEGER}')
              THEN TRY_CAST(count_text AS BIGINT) END AS occurrences
  FROM parsed
  WHERE regexp_full_match(ngram, '{LEADING_LATIN}')
    AND len(parts) = 3
    AND least(length(parts[1]), length(parts[2]), length(parts[3])) >= 2
    AND NOT list_has_any(parts, {STOPWORD_LIST})),
records AS (
  SELECT shard, line_key, w1, w2, w3, year_text, occurrences,
         (('0x' || substr(md5('42|' || year_text || '|' || w1 || ' ' || w2 || ' ' || w3), 1, 8))::BIGINT % 2)::INTEGER AS fold
  FROM kept WHERE occurrences IS NOT NULL),
counts AS (
  SELECT w1, w2, w3,
         sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END)::BIGINT AS r0,
         sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END)::BIGINT AS r1
  FROM records GROUP BY w1, w2, w3)"""

# The class table and the model over a CTE named ``counts``.
CLASSES_AND_MODEL = """
classes AS (
  SELECT r, count(*)::BIGINT AS nr, sum(other)::BIGINT AS tr
  FROM (SELECT r0 AS r, r1 AS other FROM counts UNION ALL SELECT r1, r0 FROM counts)
  GROUP BY r),
total AS (SELECT coalesce(sum(r0 + r1), 0)::BIGINT AS n FROM counts),
model AS (
  SELECT w1, w2, w3, (tr::DOUBLE / n) / nr AS probability
  FROM counts JOIN classes ON r = r0 + r1 CROSS JOIN total)"""

MODEL_ORDER = "ORDER BY w1, w2, probability DESC, w3"

DELETED_ESTIMATION_FROM_LINES = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}
SELECT w1, w2, w3, probability FROM model {MODEL_ORDER}"""

FOLD_COUNTS = f"""
WITH {LINE_FIELDS}
SELECT w1, w2, w3, r0, r1 FROM counts"""

CORPUS_TOTAL = f"""
WITH {LINE_FIELDS}
SELECT coalesce(sum(occurrences), 0)::BIGINT AS n FROM records"""

ASSIGN_FOLD = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, w1, w2, w3, occurrences, fold FROM records"""

NGRAM_LINE_QUARANTINE = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, value,
       CASE WHEN n_fields < 3 OR count_text = '' THEN 'missing_count' ELSE 'bad_count' END AS reason
FROM kept WHERE occurrences IS NULL"""

PARSE_NGRAM_RECORDS = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, ngram, year_text AS record_key,
       CASE WHEN regexp_full_match(coalesce(count_text, ''), '{ASCII_INTEGER}')
            THEN TRY_CAST(count_text AS BIGINT) END AS occurrences
FROM parsed"""

FILTER_LEADING_SCRIPT = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, ngram FROM parsed WHERE regexp_full_match(ngram, '{LEADING_LATIN}')"""

FILTER_ARITY = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, ngram FROM parsed WHERE len(parts) = 3"""

SPLIT_WORDS = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, parts[1] AS w1, parts[2] AS w2, parts[3] AS w3
FROM parsed WHERE len(parts) = 3"""

FILTER_MIN_LENGTH = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, parts[1] AS w1, parts[2] AS w2, parts[3] AS w3
FROM parsed WHERE len(parts) = 3
  AND least(length(parts[1]), length(parts[2]), length(parts[3])) >= 2"""

FILTER_STOPWORDS = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, parts[1] AS w1, parts[2] AS w2, parts[3] AS w3
FROM parsed WHERE len(parts) = 3 AND NOT list_has_any(parts, {STOPWORD_LIST})"""

FILTER_CUSTOM_STOPWORDS = f"""
WITH {LINE_FIELDS},
extra AS (SELECT DISTINCT trim(word, ' ' || chr(9) || chr(10) || chr(13)) AS word FROM stop_lists)
SELECT shard, line_key, w1, w2, w3 FROM kept
WHERE w1 NOT IN (SELECT word FROM extra) AND w2 NOT IN (SELECT word FROM extra)
  AND w3 NOT IN (SELECT word FROM extra)"""

NGRAM_LINES_TO_RECORDS = f"""
WITH {LINE_FIELDS}
SELECT shard, line_key, fl[1] AS ngram,
       CASE WHEN regexp_full_match(coalesce(fl[2], ''), '{ASCII_INTEGER}') THEN TRY_CAST(fl[2] AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(coalesce(fl[3], ''), '{ASCII_INTEGER}') THEN TRY_CAST(fl[3] AS BIGINT) END AS match_count,
       CASE WHEN regexp_full_match(coalesce(fl[4], ''), '{ASCII_INTEGER}') THEN TRY_CAST(fl[4] AS BIGINT) END AS page_count,
       CASE WHEN regexp_full_match(coalesce(fl[5], ''), '{ASCII_INTEGER}') THEN TRY_CAST(fl[5] AS BIGINT) END AS volume_count,
       len(fl)::INTEGER AS n_fields,
       (len(fl) = 5
        AND regexp_full_match(fl[2], '{ASCII_INTEGER}') AND TRY_CAST(fl[2] AS INTEGER) IS NOT NULL
        AND regexp_full_match(fl[3], '{ASCII_INTEGER}') AND TRY_CAST(fl[3] AS BIGINT) IS NOT NULL
        AND regexp_full_match(fl[4], '{ASCII_INTEGER}') AND TRY_CAST(fl[4] AS BIGINT) IS NOT NULL
        AND regexp_full_match(fl[5], '{ASCII_INTEGER}') AND TRY_CAST(fl[5] AS BIGINT) IS NOT NULL) AS well_formed
FROM fields"""

# Per-fold class statistics over ``counts``: fold, r, nr, tr.
FOLD_CLASSES = """
fold_classes AS (
  SELECT 0 AS fold, r0 AS r, count(*)::BIGINT AS nr, sum(r1)::BIGINT AS tr FROM counts GROUP BY r0
  UNION ALL
  SELECT 1 AS fold, r1 AS r, count(*)::BIGINT AS nr, sum(r0)::BIGINT AS tr FROM counts GROUP BY r1)"""

COUNT_OF_COUNTS = f"""
WITH {LINE_FIELDS}, {FOLD_CLASSES}
SELECT fold, r, nr FROM fold_classes"""

HELDOUT_MASS = f"""
WITH {LINE_FIELDS}, {FOLD_CLASSES}
SELECT fold, r, tr FROM fold_classes"""

FREQUENCY_CLASS_TABLE = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}
SELECT r, nr, tr FROM classes"""

# The four class values of each trigram at its total count r0 + r1.
ATTACHED = f"""
{FOLD_CLASSES},
attached AS (
  SELECT c.w1, c.w2, c.w3, c.r0, c.r1,
         coalesce(a.nr, 0)::BIGINT AS n0, coalesce(a.tr, 0)::BIGINT AS t01,
         coalesce(b.nr, 0)::BIGINT AS n1, coalesce(b.tr, 0)::BIGINT AS t10
  FROM counts c
  LEFT JOIN fold_classes a ON a.fold = 0 AND a.r = c.r0 + c.r1
  LEFT JOIN fold_classes b ON b.fold = 1 AND b.r = c.r0 + c.r1),
summed AS (
  SELECT w1, w2, w3, r0, r1, n0 + n1 AS nr, t01 + t10 AS tr FROM attached)"""

ATTACH_CLASS_STAT = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, n0, t01, n1, t10 FROM attached"""

UNION_FOLD_STATS = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, 0 AS fold, n0 AS nr, t01 AS tr FROM attached
UNION ALL
SELECT w1, w2, w3, 1 AS fold, n1 AS nr, t10 AS tr FROM attached"""

SUM_FOLD_STATS = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, nr, tr FROM summed"""

JOIN_NR_TR = SUM_FOLD_STATS

ATTACH_CORPUS_TOTAL = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, nr, tr, (SELECT sum(r0 + r1) FROM counts)::BIGINT AS n FROM summed"""

DROP_UNSUPPORTED = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, nr, tr FROM summed WHERE nr <> 0"""

DELETED_PROBABILITY = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, (tr::DOUBLE / (SELECT sum(r0 + r1) FROM counts)) / nr AS probability
FROM summed WHERE nr <> 0"""

PER_FOLD_CLASS_ESTIMATION = f"""
WITH {LINE_FIELDS}, {FOLD_CLASSES},
per_fold AS (
  SELECT c.w1, c.w2, c.w3,
         coalesce(a.nr, 0) + coalesce(b.nr, 0) AS nr, coalesce(a.tr, 0) + coalesce(b.tr, 0) AS tr
  FROM counts c
  LEFT JOIN fold_classes a ON a.fold = 0 AND a.r = c.r0
  LEFT JOIN fold_classes b ON b.fold = 1 AND b.r = c.r1)
SELECT w1, w2, w3, (tr::DOUBLE / (SELECT sum(r0 + r1) FROM counts)) / nr AS probability
FROM per_fold WHERE nr <> 0 {MODEL_ORDER}"""

SORT_MODEL = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}
SELECT (row_number() OVER (ORDER BY w1, w2, probability DESC, w3) - 1)::BIGINT AS position,
       w1, w2, w3, probability
FROM model"""

TOP_K_NEXT_WORDS = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}
SELECT w1, w2, rank::INTEGER AS rank, w3, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rank
  FROM model)
WHERE rank <= 5"""

CONTEXT_FANOUT = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}
SELECT w1, w2, count(*)::BIGINT AS continuations, sum(probability) AS probability_sum,
       max(probability) AS max_probability,
       count(*) FILTER (WHERE probability = 0)::BIGINT AS zero_rows
FROM model GROUP BY w1, w2"""

ZERO_PROBABILITY_TRIGRAMS = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, r0, r1, nr FROM summed WHERE nr > 0 AND tr = 0"""

UNSUPPORTED_TRIGRAM_REPORT = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT w1, w2, w3, r0, r1, (r0 + r1)::BIGINT AS r FROM summed WHERE nr = 0"""

TOTAL_COUNT_HISTOGRAM = f"""
WITH {LINE_FIELDS}, {ATTACHED}
SELECT (r0 + r1)::BIGINT AS r, count(*)::BIGINT AS trigrams, bool_or(nr > 0) AS supported
FROM summed GROUP BY r0 + r1"""

FILTER_FUNNEL_REPORT = f"""
WITH {LINE_FIELDS},
depth AS (
  SELECT CASE WHEN NOT regexp_full_match(ngram, '{LEADING_LATIN}') THEN 1
              WHEN len(parts) <> 3 THEN 2
              WHEN least(length(parts[1]), length(parts[2]), length(parts[3])) < 2 THEN 3
              WHEN list_has_any(parts, {STOPWORD_LIST}) THEN 4
              WHEN NOT regexp_full_match(coalesce(count_text, ''), '{ASCII_INTEGER}')
                   OR TRY_CAST(count_text AS BIGINT) IS NULL THEN 5
              ELSE 6 END AS d
  FROM parsed),
steps AS (
  SELECT * FROM (VALUES ('lines', 1), ('leading_letter', 2), ('three_words', 3),
                        ('min_length', 4), ('no_stopword', 5), ('valid_count', 6)) t(step, position))
SELECT step, position::INTEGER AS position,
       (SELECT count(*) FROM depth WHERE d >= position)::BIGINT AS lines
FROM steps"""

STOPWORD_HIT_REPORT = f"""
WITH {LINE_FIELDS},
cand AS (
  SELECT shard, line_key, list_distinct(parts) AS p FROM parsed
  WHERE regexp_full_match(ngram, '{LEADING_LATIN}') AND len(parts) = 3),
hits AS (SELECT unnest(p) AS word FROM cand)
SELECT word, count(*)::BIGINT AS lines FROM hits
WHERE list_contains({STOPWORD_LIST}, word) GROUP BY word"""

FOLD_BALANCE_REPORT = f"""
WITH {LINE_FIELDS},
per_fold AS (
  SELECT fold, count(*)::BIGINT AS records, sum(occurrences)::BIGINT AS occurrences,
         count(DISTINCT (w1, w2, w3))::BIGINT AS trigrams
  FROM records GROUP BY fold)
SELECT f.fold::INTEGER AS fold, coalesce(records, 0)::BIGINT AS records,
       coalesce(occurrences, 0)::BIGINT AS occurrences, coalesce(trigrams, 0)::BIGINT AS trigrams
FROM (VALUES (0), (1)) f(fold) LEFT JOIN per_fold p ON p.fold = f.fold"""

DUPLICATE_LINE_REPORT = """
SELECT shard, count(*)::BIGINT AS rows, count(DISTINCT line_key)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT line_key))::BIGINT AS repeated_rows, max(line_key) AS max_line_key
FROM ngram_lines GROUP BY shard"""

CASE_VARIANT_TRIGRAMS = f"""
WITH {LINE_FIELDS},
spelled AS (SELECT w1 || ' ' || w2 || ' ' || w3 AS spelling, r0 + r1 AS occ FROM counts)
SELECT lower(spelling) AS folded, count(*)::BIGINT AS variants,
       list_sort(list(spelling)) AS spellings, sum(occ)::BIGINT AS occurrences
FROM spelled GROUP BY lower(spelling) HAVING count(*) >= 2"""

EXTRA_STOPWORDS = """
extra AS (SELECT DISTINCT trim(word, ' ' || chr(9) || chr(10) || chr(13)) AS word FROM stop_lists)"""

_NO_EXTRA = ("FROM kept WHERE occurrences IS NOT NULL AND w1 NOT IN (SELECT word FROM extra)"
             " AND w2 NOT IN (SELECT word FROM extra) AND w3 NOT IN (SELECT word FROM extra))")

DELETED_ESTIMATION_CUSTOM_STOPWORDS = f"""
WITH {EXTRA_STOPWORDS},
{LINE_FIELDS.replace("FROM kept WHERE occurrences IS NOT NULL)", _NO_EXTRA)},
{CLASSES_AND_MODEL}
SELECT w1, w2, w3, probability FROM model {MODEL_ORDER}"""

STAGE_TSV_ROUNDTRIP = FOLD_COUNTS

# Distinct typed count rows that pass the filters of ``script``; records have a match_count.
def _count_records(leading: str) -> str:
    return f"""
rows_d AS (SELECT DISTINCT * FROM ngram_counts),
rows_p AS (SELECT *, string_split(rtrim(ngram, ' '), ' ') AS parts FROM rows_d),
rows_k AS (
  SELECT corpus, parts[1] AS w1, parts[2] AS w2, parts[3] AS w3,
         coalesce(CAST(year AS VARCHAR), '') AS year_text, match_count
  FROM rows_p
  WHERE regexp_full_match(ngram, '{leading}') AND len(parts) = 3
    AND least(length(parts[1]), length(parts[2]), length(parts[3])) >= 2
    AND NOT list_has_any(parts, {STOPWORD_LIST})),
crecords AS (
  SELECT *, (('0x' || substr(md5('42|' || year_text || '|' || w1 || ' ' || w2 || ' ' || w3), 1, 8))::BIGINT % 2)::INTEGER AS fold
  FROM rows_k WHERE match_count IS NOT NULL)"""


COUNT_RECORDS = _count_records(LEADING_LATIN)

CORPUS_COUNTS = f"""
{COUNT_RECORDS},
ccounts AS (
  SELECT corpus, w1, w2, w3,
         sum(CASE WHEN fold = 0 THEN match_count ELSE 0 END)::BIGINT AS r0,
         sum(CASE WHEN fold = 1 THEN match_count ELSE 0 END)::BIGINT AS r1
  FROM crecords GROUP BY corpus, w1, w2, w3),
cclasses AS (
  SELECT corpus, r, count(*)::BIGINT AS nr, sum(other)::BIGINT AS tr
  FROM (SELECT corpus, r0 AS r, r1 AS other FROM ccounts UNION ALL SELECT corpus, r1, r0 FROM ccounts)
  GROUP BY corpus, r),
ctotal AS (SELECT corpus, sum(r0 + r1)::BIGINT AS n FROM ccounts GROUP BY corpus),
cmodel AS (
  SELECT c.corpus, w1, w2, w3, (tr::DOUBLE / n) / nr AS probability
  FROM ccounts c JOIN cclasses k ON k.corpus = c.corpus AND k.r = c.r0 + c.r1
  JOIN ctotal t ON t.corpus = c.corpus)"""

DELETED_ESTIMATION_BY_CORPUS = f"""
WITH {CORPUS_COUNTS}
SELECT corpus, w1, w2, w3, probability FROM cmodel ORDER BY corpus, w1, w2, probability DESC, w3"""

CLASS_TABLE_PER_CORPUS = f"""
WITH {CORPUS_COUNTS}
SELECT corpus, r, nr, tr FROM cclasses"""

NEXT_WORDS_BY_CORPUS = f"""
WITH {CORPUS_COUNTS}
SELECT corpus, w1, w2, rank::INTEGER AS rank, w3, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY probability DESC, w3) AS rank
  FROM cmodel)
WHERE rank <= 5"""

HEBREW_DELETED_ESTIMATION = f"""
WITH {_count_records(LEADING_HEBREW)},
counts AS (
  SELECT w1, w2, w3,
         sum(CASE WHEN fold = 0 THEN match_count ELSE 0 END)::BIGINT AS r0,
         sum(CASE WHEN fold = 1 THEN match_count ELSE 0 END)::BIGINT AS r1
  FROM crecords GROUP BY w1, w2, w3),
{CLASSES_AND_MODEL}
SELECT w1, w2, w3, probability FROM model {MODEL_ORDER}"""

CORPUS_SUMMARY = f"""
WITH {COUNT_RECORDS},
raw AS (SELECT corpus, count(*)::BIGINT AS rows, min(year) AS min_year, max(year) AS max_year
        FROM ngram_counts GROUP BY corpus),
dist AS (SELECT corpus, count(*)::BIGINT AS distinct_rows,
                count(*) FILTER (WHERE match_count IS NULL)::BIGINT AS null_counts
         FROM rows_d GROUP BY corpus),
kept AS (SELECT corpus, count(*)::BIGINT AS kept_records, sum(match_count)::BIGINT AS n,
                count(DISTINCT (w1, w2, w3))::BIGINT AS trigrams
         FROM crecords GROUP BY corpus)
SELECT r.corpus, rows, distinct_rows, null_counts, coalesce(kept_records, 0)::BIGINT AS kept_records,
       coalesce(n, 0)::BIGINT AS n, coalesce(trigrams, 0)::BIGINT AS trigrams, min_year, max_year
FROM raw r JOIN dist d ON d.corpus = r.corpus LEFT JOIN kept k ON k.corpus = r.corpus"""

# ---- saved runs ----------------------------------------------------------------

STAGE_ORDER_LIST = ("['split', 'class_n0', 'class_t01', 'attach_n0', 'attach_t01', 'class_n1', "
                    "'class_t10', 'attach_n1', 'attach_t10', 'sum_nr', 'sum_tr', 'probability', "
                    "'result']")

CLEAN_LOG = """
log AS (SELECT DISTINCT * FROM run_log)"""

RUN_STATUS_REPORT = f"""
WITH {CLEAN_LOG}
SELECT run_id,
       CASE WHEN bool_or(stage = 'result' AND status = 'succeeded') THEN 'finished' ELSE 'stopped' END AS state,
       {STAGE_ORDER_LIST}[max(list_position({STAGE_ORDER_LIST}, stage)) FILTER (WHERE status = 'succeeded')] AS last_done_stage,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_attempts,
       count(*) FILTER (WHERE status IN ('stopped', 'running'))::BIGINT AS open_attempts,
       min(started_at) AS started_at, max(ended_at) AS last_ended_at
FROM log GROUP BY run_id"""

RUN_STAGE_DURATIONS = f"""
WITH {CLEAN_LOG},
secs AS (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS s FROM log)
SELECT run_id, stage, count(DISTINCT attempt)::BIGINT AS attempts,
       bool_or(status = 'succeeded') AS succeeded,
       arg_max(s, attempt) FILTER (WHERE status = 'succeeded') AS seconds,
       coalesce(sum(s) FILTER (WHERE status = 'failed'), 0.0) AS wasted_seconds
FROM secs GROUP BY run_id, stage"""

STAGE_VOLUME_REPORT = """
SELECT run_id, stage, attempt, count(*)::BIGINT AS records,
       sum(octet_length(encode(line)) + 1)::BIGINT AS bytes,
       count(DISTINCT part_file)::BIGINT AS part_files
FROM stage_lines GROUP BY run_id, stage, attempt"""

# Saved lines split on TAB with trailing empty fields dropped.
SAVED_FIELDS = r"""
saved AS (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS sf FROM stage_lines),
split_parsed AS (
  SELECT *, (len(sf) = 3 AND regexp_full_match(sf[1], '[^ ]+ [^ ]+ [^ ]+')
             AND regexp_full_match(sf[2], '[0-9]+') AND TRY_CAST(sf[2] AS BIGINT) IS NOT NULL
             AND regexp_full_match(sf[3], '[0-9]+') AND TRY_CAST(sf[3] AS BIGINT) IS NOT NULL)
            AS counted
  FROM saved WHERE stage = 'split'),
split_rows AS (
  SELECT run_id, attempt, part_file, line_no,
         string_split(sf[1], ' ')[1] AS w1, string_split(sf[1], ' ')[2] AS w2,
         string_split(sf[1], ' ')[3] AS w3, sf[2]::BIGINT AS r0, sf[3]::BIGINT AS r1
  FROM split_parsed WHERE counted),
result_rows AS (
  SELECT run_id, attempt, part_file, line_no,
         string_split(sf[1], ' ')[1] AS w1, string_split(sf[1], ' ')[2] AS w2,
         string_split(sf[1], ' ')[3] AS w3, sf[2]::DOUBLE AS probability
  FROM saved
  WHERE stage = 'result' AND len(sf) = 2 AND regexp_full_match(sf[1], '[^ ]+ [^ ]+ [^ ]+')
    AND regexp_full_match(sf[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))"""

READ_SAVED_SPLIT = f"""
WITH {SAVED_FIELDS}
SELECT run_id, attempt, part_file, line_no, w1, w2, w3, r0, r1 FROM split_rows"""

READ_SAVED_MODEL = f"""
WITH {SAVED_FIELDS}
SELECT run_id, w1, w2, w3, probability, part_file, line_no FROM result_rows"""

SAVED_SPLIT_INTEGRITY = f"""
WITH {SAVED_FIELDS}, {CLEAN_LOG},
main AS (
  SELECT run_id, attempt, count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT counted)::BIGINT AS bad_lines,
         count(DISTINCT part_file)::BIGINT AS part_files
  FROM split_parsed GROUP BY run_id, attempt),
occ AS (SELECT run_id, attempt, sum(r0 + r1)::BIGINT AS occurrences FROM split_rows GROUP BY ALL),
rep AS (
  SELECT run_id, attempt, count(*)::BIGINT AS repeated_trigrams FROM (
    SELECT run_id, attempt, w1, w2, w3 FROM split_rows GROUP BY ALL HAVING count(*) >= 2)
  GROUP BY ALL)
SELECT m.run_id, m.attempt, lines, bad_lines, part_files,
       coalesce(repeated_trigrams, 0)::BIGINT AS repeated_trigrams,
       coalesce(occurrences, 0)::BIGINT AS occurrences, l.status
FROM main m
LEFT JOIN occ o ON o.run_id = m.run_id AND o.attempt = m.attempt
LEFT JOIN rep r ON r.run_id = m.run_id AND r.attempt = m.attempt
LEFT JOIN log l ON l.run_id = m.run_id AND l.attempt = m.attempt AND l.stage = 'split'"""

STOPPED_ATTEMPT_LEFTOVERS = f"""
WITH {CLEAN_LOG},
ok AS (SELECT run_id, stage, attempt FROM log WHERE status = 'succeeded'),
best AS (SELECT run_id, stage, max(attempt) AS best FROM ok GROUP BY ALL),
parts AS (SELECT run_id, stage, attempt, part_file, count(*)::BIGINT AS lines FROM stage_lines GROUP BY ALL)
SELECT p.run_id, p.stage, p.attempt, p.part_file, p.lines, coalesce(b.best > p.attempt, false) AS superseded
FROM parts p LEFT JOIN best b ON b.run_id = p.run_id AND b.stage = p.stage
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.run_id = p.run_id AND ok.stage = p.stage AND ok.attempt = p.attempt)"""

RESUME_FROM_SAVED_SPLIT = f"""
WITH {SAVED_FIELDS}, {CLEAN_LOG},
runs AS (
  SELECT run_id, max(attempt) AS attempt FROM log WHERE stage = 'split' AND status = 'succeeded'
  GROUP BY run_id
  HAVING run_id NOT IN (SELECT run_id FROM log WHERE stage = 'result' AND status = 'succeeded')),
rcounts AS (
  SELECT s.run_id, w1, w2, w3, sum(r0)::BIGINT AS r0, sum(r1)::BIGINT AS r1
  FROM split_rows s JOIN runs USING (run_id, attempt) GROUP BY ALL),
rclasses AS (
  SELECT run_id, r, count(*) AS nr, sum(other) AS tr
  FROM (SELECT run_id, r0 AS r, r1 AS other FROM rcounts UNION ALL SELECT run_id, r1, r0 FROM rcounts)
  GROUP BY ALL),
rtotal AS (SELECT run_id, sum(r0 + r1) AS n FROM rcounts GROUP BY run_id)
SELECT c.run_id, w1, w2, w3, (tr::DOUBLE / n) / nr AS probability
FROM rcounts c JOIN rclasses k ON k.run_id = c.run_id AND k.r = c.r0 + c.r1
JOIN rtotal t ON t.run_id = c.run_id
ORDER BY c.run_id, w1, w2, probability DESC, w3"""

# ---- requests --------------------------------------------------------------------

CLEAN_REQUESTS = """
req AS (
  SELECT request_id, trim(any_value(w1), ' ' || chr(9)) AS w1, trim(any_value(w2), ' ' || chr(9)) AS w2,
         coalesce(any_value(k), 5)::INTEGER AS k_effective, any_value(asked_at) AS asked_at,
         any_value(received_at) AS received_at
  FROM lookup_pairs GROUP BY request_id)"""

LOOKUP_REQUESTS_CLEAN = f"""
WITH {CLEAN_REQUESTS}
SELECT request_id, w1, w2, k_effective, (w2 IS NOT NULL AND k_effective > 0) AS valid, asked_at,
       (epoch_us(received_at) - epoch_us(asked_at)) / 1e6 AS lag_seconds,
       (epoch_us(received_at) - epoch_us(asked_at)) / 1e6 > 3600 AS late
FROM req"""

LOOKUP_DEMAND_REPORT = f"""
WITH {CLEAN_REQUESTS}
SELECT CAST(asked_at AS DATE) AS day, w1, w2, count(DISTINCT request_id)::BIGINT AS requests
FROM req WHERE w2 IS NOT NULL GROUP BY ALL"""

LOOKUP_CONTEXTS = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}, {CLEAN_REQUESTS}
SELECT w1, w2, w3, probability FROM model
WHERE (w1, w2) IN (SELECT (w1, w2) FROM req WHERE w2 IS NOT NULL)"""

LOOKUP_ANSWERS = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}, {CLEAN_REQUESTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rank FROM model)
SELECT request_id, rank::INTEGER AS rank, w3, probability
FROM req JOIN ranked USING (w1, w2) WHERE rank <= k_effective"""

UNANSWERED_REQUESTS = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}, {CLEAN_REQUESTS}
SELECT w1, w2, count(DISTINCT request_id)::BIGINT AS requests, min(asked_at) AS first_asked
FROM req r
WHERE w2 IS NULL OR NOT EXISTS (SELECT 1 FROM model m WHERE m.w1 = r.w1 AND m.w2 = r.w2)
GROUP BY w1, w2"""

SAVED_MODEL_LOOKUP = f"""
WITH {SAVED_FIELDS}, {CLEAN_LOG}, {CLEAN_REQUESTS},
done AS (SELECT run_id, max(attempt) AS attempt FROM log WHERE stage = 'result' AND status = 'succeeded' GROUP BY run_id),
newest AS (SELECT d.run_id, d.attempt FROM done d WHERE EXISTS (
             SELECT 1 FROM stage_lines s WHERE s.stage = 'result' AND s.run_id = d.run_id AND s.attempt = d.attempt)
           ORDER BY run_id DESC LIMIT 1),
smodel AS (SELECT w1, w2, w3, probability FROM result_rows JOIN newest USING (run_id, attempt)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rank FROM smodel)
SELECT request_id, rank::INTEGER AS rank, w3, probability
FROM req JOIN ranked USING (w1, w2) WHERE rank <= k_effective"""

# ---- documents -------------------------------------------------------------------

DOCUMENT_OCCURRENCES = r"""
tok AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n]+') AS a FROM documents),
occ AS (
  SELECT doc_id, unnest(a[1:len(a)-2]) AS w1, unnest(a[2:len(a)-1]) AS w2, unnest(a[3:len(a)]) AS w3
  FROM tok WHERE len(a) >= 3)"""

NGRAM_RECORDS_FROM_TEXT = f"""
WITH {DOCUMENT_OCCURRENCES}
SELECT doc_id, w1 || ' ' || w2 || ' ' || w3 AS ngram, count(*)::BIGINT AS occurrences
FROM occ GROUP BY ALL"""

DELETED_ESTIMATION_FROM_DOCUMENTS = f"""
WITH {DOCUMENT_OCCURRENCES},
rec AS (SELECT doc_id, w1, w2, w3, count(*) AS occurrences FROM occ GROUP BY ALL),
dkept AS (
  SELECT *, ('0x' || substr(md5('42|' || doc_id || '|' || w1 || ' ' || w2 || ' ' || w3), 1, 8))::BIGINT % 2 AS fold
  FROM rec
  WHERE regexp_full_match(w1 || ' ' || w2 || ' ' || w3, '{LEADING_LATIN}')
    AND least(length(w1), length(w2), length(w3)) >= 2
    AND NOT list_has_any([w1, w2, w3], {STOPWORD_LIST})),
counts AS (
  SELECT w1, w2, w3,
         sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END)::BIGINT AS r0,
         sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END)::BIGINT AS r1
  FROM dkept GROUP BY ALL),
{CLASSES_AND_MODEL}
SELECT w1, w2, w3, probability FROM model {MODEL_ORDER}"""

STAGED_DELETED_ESTIMATION = DELETED_ESTIMATION_FROM_LINES

# The streaming jobs end, once every line has arrived, at the batch results.
STREAMING_FOLD_COUNTS = FOLD_COUNTS
STREAMING_LINE_QUARANTINE = NGRAM_LINE_QUARANTINE
STREAMING_CORPUS_TOTAL = CORPUS_TOTAL
STREAMING_CLASS_TABLE = FREQUENCY_CLASS_TABLE
STREAMING_LOOKUP_ANSWERS = LOOKUP_ANSWERS
REQUESTS_UPSERT = LOOKUP_REQUESTS_CLEAN
STREAMING_RUN_MONITOR = RUN_STATUS_REPORT

# Hourly demand when no request is later than the lateness allowance.
HOURLY_DEMAND = f"""
WITH {CLEAN_REQUESTS}
SELECT time_bucket(INTERVAL 1 HOUR, asked_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, asked_at) + INTERVAL 1 HOUR AS window_end,
       w1, w2, count(*)::BIGINT AS requests
FROM req WHERE w2 IS NOT NULL GROUP BY ALL"""

SEED_STABILITY = f"""
WITH {LINE_FIELDS},
seeded AS (
  SELECT r.w1, r.w2, r.w3, r.occurrences, s.seed,
         ('0x' || substr(md5(s.seed::VARCHAR || '|' || year_text || '|' || w1 || ' ' || w2 || ' ' || w3), 1, 8))::BIGINT % 2 AS sfold
  FROM records r CROSS JOIN range(10) s(seed)),
scounts AS (
  SELECT seed, w1, w2, w3, sum(CASE WHEN sfold = 0 THEN occurrences ELSE 0 END) AS r0,
         sum(CASE WHEN sfold = 1 THEN occurrences ELSE 0 END) AS r1
  FROM seeded GROUP BY ALL),
sclasses AS (
  SELECT seed, r, count(*) AS nr, sum(other) AS tr
  FROM (SELECT seed, r0 AS r, r1 AS other FROM scounts UNION ALL SELECT seed, r1, r0 FROM scounts)
  GROUP BY ALL),
stotal AS (SELECT seed, sum(r0 + r1) AS n FROM scounts GROUP BY seed),
smodel AS (
  SELECT c.seed, w1, w2, w3, (tr::DOUBLE / n) / nr AS p
  FROM scounts c JOIN sclasses k ON k.seed = c.seed AND k.r = c.r0 + c.r1
  JOIN stotal t ON t.seed = c.seed),
stats AS (
  SELECT w1, w2, w3, count(*) AS runs, min(p) AS min_probability, max(p) AS max_probability,
         avg(p) AS mean_probability
  FROM smodel GROUP BY ALL)
SELECT t.w1, t.w2, t.w3, coalesce(runs, 0)::INTEGER AS runs, min_probability, max_probability,
       mean_probability
FROM (SELECT DISTINCT w1, w2, w3 FROM records) t LEFT JOIN stats USING (w1, w2, w3)"""

NEXT_WORD_HIT_RATE = f"""
WITH {LINE_FIELDS.replace("FROM records GROUP BY w1, w2, w3)", "FROM yr WHERE y < 2000 GROUP BY w1, w2, w3)").replace("counts AS (", "yr AS (SELECT *, CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]+') THEN TRY_CAST(year_text AS BIGINT) END AS y FROM records WHERE regexp_full_match(year_text, '[+-]?[0-9]+') AND TRY_CAST(year_text AS BIGINT) IS NOT NULL),\ncounts AS (")},
{CLASSES_AND_MODEL},
top AS (
  SELECT w1, w2, w3 FROM (
    SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) AS rk FROM model)
  WHERE rk <= 5),
test AS (
  SELECT DISTINCT w1, w2, w3 FROM yr
  WHERE y >= 2000 AND (w1, w2) IN (SELECT (w1, w2) FROM model))
SELECT count(*)::BIGINT AS tested, count(top.w3)::BIGINT AS hits,
       CASE WHEN count(*) > 0 THEN count(top.w3)::DOUBLE / count(*) END AS hit_rate
FROM test LEFT JOIN top USING (w1, w2, w3)"""

# ---- phrases, releases and trends --------------------------------------------------

COMPLETE_PHRASES = f"""
WITH RECURSIVE {LINE_FIELDS}, {CLASSES_AND_MODEL},
best AS (
  SELECT w1, w2, w3 FROM model
  QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) = 1),
grown AS (
  SELECT w1, w2, [w1, w2, w3] AS words FROM best
  UNION ALL
  SELECT g.w1, g.w2, list_append(g.words, b.w3)
  FROM grown g JOIN best b ON b.w1 = g.words[-2] AND b.w2 = g.words[-1] WHERE len(g.words) < 10)
SELECT w1, w2, array_to_string(arg_max(words, len(words)), ' ') AS phrase, max(len(words))::INTEGER AS words
FROM grown GROUP BY w1, w2"""

TYPED_WORD_SUGGESTIONS = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL},
typed_rows AS (
  SELECT w1, w2, w3, probability, substr(w3, 1, unnest(range(1, length(w3) + 1))) AS typed FROM model)
SELECT w1, w2, typed, row_number() OVER (PARTITION BY w1, w2, typed ORDER BY probability DESC, w3)::INTEGER AS rank,
       w3, probability
FROM typed_rows QUALIFY rank <= 5"""

MODEL_RELEASE_DIFF = f"""
WITH {LINE_FIELDS}, {CLASSES_AND_MODEL}, {SAVED_FIELDS}, {CLEAN_LOG},
done AS (SELECT run_id, max(attempt) AS attempt FROM log WHERE stage = 'result' AND status = 'succeeded' GROUP BY run_id),
newest AS (SELECT d.run_id, d.attempt FROM done d WHERE EXISTS (
             SELECT 1 FROM stage_lines s WHERE s.stage = 'result' AND s.run_id = d.run_id AND s.attempt = d.attempt)
           ORDER BY run_id DESC LIMIT 1),
released AS (
  SELECT w1, w2, w3, max(probability) AS old_probability FROM result_rows JOIN newest USING (run_id, attempt) GROUP BY ALL),
old AS (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY old_probability DESC, w3)::INTEGER AS old_rank FROM released),
new AS (
  SELECT w1, w2, w3, probability AS new_probability,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3)::INTEGER AS new_rank FROM model)
SELECT w1, w2, w3, old_probability, new_probability, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped'
            WHEN new_probability > old_probability THEN 'higher'
            WHEN new_probability < old_probability THEN 'lower' ELSE 'same' END AS change
FROM old FULL JOIN new USING (w1, w2, w3)"""

ESTIMATE_CALIBRATION = f"""
WITH {LINE_FIELDS.replace("counts AS (", "all_counts AS (")},
dated AS (SELECT *, TRY_CAST(year_text AS BIGINT) AS y FROM records WHERE regexp_full_match(year_text, '{ASCII_INTEGER}')),
counts AS (
  SELECT w1, w2, w3, coalesce(sum(occurrences) FILTER (fold = 0), 0)::BIGINT AS r0,
         coalesce(sum(occurrences) FILTER (fold = 1), 0)::BIGINT AS r1
  FROM dated WHERE y < 2000 GROUP BY ALL),
{CLASSES_AND_MODEL},
later AS (SELECT w1, w2, w3, sum(occurrences)::BIGINT AS n FROM dated WHERE y >= 2000 GROUP BY ALL)
SELECT r0 + r1 AS r, count(*)::BIGINT AS trigrams, CASE WHEN any_value(total.n) <> 0 THEN any_value(probability) END AS estimated,
       (r0 + r1)::DOUBLE / nullif(any_value(total.n), 0) AS relative_frequency,
       coalesce(sum(later.n), 0)::DOUBLE / nullif((SELECT sum(n) FROM later), 0) / count(*) AS later_frequency
FROM counts LEFT JOIN model USING (w1, w2, w3) LEFT JOIN later USING (w1, w2, w3) CROSS JOIN total
GROUP BY r0 + r1"""

# Every year of the corpus is tried for every trigram.
USAGE_CHANGE_YEARS = f"""
WITH {COUNT_RECORDS},
dated AS (SELECT corpus, w1, w2, w3, year_text::INTEGER AS year, sum(match_count)::BIGINT AS n FROM crecords WHERE year_text <> '' AND match_count > 0 GROUP BY ALL),
years AS (
  SELECT corpus, year, coalesce(sum(sum(n)) OVER (PARTITION BY corpus ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE
         / sum(sum(n)) OVER (PARTITION BY corpus) AS expected
  FROM dated GROUP BY corpus, year),
trigrams AS (SELECT corpus, w1, w2, w3, sum(n)::BIGINT AS occurrences FROM dated GROUP BY ALL),
gaps AS (
  SELECT t.*, y.year, y.expected - coalesce(sum(d.n), 0)::DOUBLE / t.occurrences AS gap
  FROM trigrams t JOIN years y USING (corpus)
  LEFT JOIN dated d ON d.corpus = t.corpus AND d.w1 = t.w1 AND d.w2 = t.w2 AND d.w3 = t.w3 AND d.year < y.year
  GROUP BY t.corpus, t.w1, t.w2, t.w3, t.occurrences, y.year, y.expected),
widest AS (SELECT *, max(abs(gap)) OVER (PARTITION BY corpus, w1, w2, w3) AS most FROM gaps)
SELECT corpus, w1, w2, w3, occurrences, CASE WHEN most > 0 THEN year END AS change_year, gap AS shift
FROM widest WHERE abs(gap) >= most - 1e-12
QUALIFY row_number() OVER (PARTITION BY corpus, w1, w2, w3 ORDER BY year) = 1"""

WORDS_USED_ALIKE = f"""
WITH {LINE_FIELDS},
followers AS (SELECT w1 AS word, w2 AS follower FROM counts UNION SELECT w2, w3 FROM counts),
sizes AS (SELECT word, count(*) AS n FROM followers GROUP BY word),
met AS (SELECT a.word, b.word AS alike, count(*)::BIGINT AS shared FROM followers a JOIN followers b USING (follower) WHERE a.word <> b.word GROUP BY ALL),
measured AS (SELECT met.*, shared::DOUBLE / (a.n + b.n - shared) AS similarity FROM met JOIN sizes a USING (word) JOIN sizes b ON b.word = alike)
SELECT word, (row_number() OVER ranks)::INTEGER AS rank, alike, shared, similarity FROM measured
WINDOW ranks AS (PARTITION BY word ORDER BY similarity DESC, shared DESC, alike)
QUALIFY row_number() OVER ranks <= 5"""
