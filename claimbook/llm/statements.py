"""DuckDB SQL reference implementations of some corpus queries, over views named after the tables."""

# Reference for ``queries.rule_verdicts``. Applies every rule to every text.
RULE_VERDICTS_SQL = r"""
    WITH split AS MATERIALIZED (
      SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
      FROM documents),
    runs AS (
      SELECT row_no, unnest(range(1, len(words) - 6)) AS start,
        unnest([words[n:n + 7] FOR n IN range(1, len(words) - 6)]) AS run
      FROM split),
    repeated AS (
      SELECT row_no, count(DISTINCT start + step) AS n
      FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1), range(8) steps(step)
      GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words,
      length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
      len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
      len(lines) - len(list_distinct(lines)) AS n_dup_lines,
      coalesce(repeated.n, 0) AS n_repeat_words,
      n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
      NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND n_symbols <= 0.1 * n_words
        AND len([w FOR w IN words IF regexp_matches(w, '\pL')]) >= 0.8 * n_words
        AND len([w FOR w IN words IF regexp_matches(w, '^\p{Lu}{2}')]) <= 0.5 * n_words
        AND n_dup_lines <= greatest(0.3 * len(lines), 2)
        AND len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) <= 0.9 * len(lines)
        AND len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) <= 0.3 * len(lines)
        AND NOT contains(lower(whole), 'lorem ipsum') AS kept
    FROM split LEFT JOIN repeated USING (row_no)"""

# Reference for ``queries.benchmark_overlaps``. Joins all word n-grams of both tables.
BENCHMARK_OVERLAPS_SQL = r"""
    WITH texts AS MATERIALIZED (
      SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
          translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
      FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL SELECT true, item_id, text FROM benchmark)),
    sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND size > 0),
    windows AS (
      SELECT row_no, is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
      FROM texts, sizes WHERE NOT is_item OR size = least(len(words), 13)),
    hits AS (
      SELECT own.row_no, count(DISTINCT own.start + step) AS n,
        list_sort(list(DISTINCT coalesce(item.id::TEXT, ''))) AS items
      FROM windows own JOIN windows item USING (phrase), range(13) steps(step)
      WHERE NOT own.is_item AND item.is_item AND step < own.size
      GROUP BY own.row_no)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n, 0) AS n_hit,
      coalesce(len(items), 0) AS n_items,
      sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
      n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item"""
