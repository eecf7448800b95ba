"""DuckDB reference queries for the parts of the text queries that SQL can express. They assume unique ids."""

# The columns of compression_band_verdicts that do not require compression.
WORD_STATISTICS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
  FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
  SELECT doc_id, count(DISTINCT place) AS n
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# The columns of license_scan that count plain mentions of license names.
LICENSE_NAMES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
named AS (
  SELECT doc_id, place, CASE
    WHEN word IN ('mit', 'apache') AND lead(word) OVER ahead = 'license' THEN word
    WHEN word = 'general' AND lead(word) OVER ahead = 'public' AND lead(word, 2) OVER ahead = 'license' THEN 'gpl'
    END AS label
  FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN named USING (doc_id) GROUP BY doc_id
"""

# The columns of suffix_tree_scores that use only the root (unigram) model. Requires a table folds(doc_id, held_out).
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
  SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+'), '')) AS word
  FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id, held_out
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
  SELECT item, least(len(words), 13) AS size,
         unnest([array_to_string(words[place:place + 12], ' ')
                 FOR place IN range(1, greatest(len(words) - 11, 2))]) AS gram
  FROM items WHERE len(words) > 0),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts),
seen AS (
  SELECT doc_id, size, generate_subscripts(words, 1) AS place,
         unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) + 1)]) AS gram
  FROM sized),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS place FROM seen JOIN windows USING (gram, size))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

# Compares all runs of consecutive lines, whereas the Spark operator only checks around matching fingerprints.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
lines AS (SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words FROM numbered),
ahead AS (
  SELECT doc_id, list(line) OVER three AS texts, list(number) OVER three AS numbers, list(words) OVER three AS counts
  FROM lines WHERE words > 0
  WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
  SELECT doc_id, numbers[1] AS first_line, numbers[size] AS last_line
  FROM (SELECT *, generate_subscripts(texts, 1) AS size FROM ahead)
  WHERE size = 3 OR list_sum(counts[1:size]) >= 50
  QUALIFY row_number() OVER (PARTITION BY texts[1:size] ORDER BY doc_id, numbers[1]) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone FROM later),
cleared AS (
  SELECT doc_id, count(gone) AS n,
         coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest
  FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_removed_lines, rest AS text FROM documents LEFT JOIN cleared USING (doc_id)
"""
