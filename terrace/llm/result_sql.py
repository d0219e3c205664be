"""DuckDB reference queries over a ``documents`` table, for the jobs that can be expressed in SQL."""

_WORDS_CTE = r"""
texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
)"""


def _windows_cte(size: int) -> str:
    return f"""
windows AS (
    SELECT
        row_no,
        doc_id,
        place,
        concat_ws(' ', {", ".join(f"lead(word, {offset}) OVER in_text" for offset in range(size))}) AS run
    FROM words
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place + {size - 1} <= n_words
)"""


QUALITY_VERDICTS_SQL = rf"""
WITH {_WORDS_CTE}, {_windows_cte(3)},
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT row_no, unnest(range(place, place + 3)) AS covered
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1)
    )
    GROUP BY row_no
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) AS n_letterless_words,
        len([w FOR w IN words IF regexp_matches(w, '\p{{Lu}}') AND NOT regexp_matches(w, '\p{{Ll}}')]) AS n_upper_words,
        len(lines) AS n_lines
    FROM lined LEFT JOIN repeats USING (row_no)
), ledger AS (
    SELECT
        *,
        (n_words < 50)::BIGINT
            + 2 * (100 * n_repeat_words > 50 * n_words)::INT
            + 4 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
            + 8 * (100 * n_symbols > 10 * n_words)::INT
            + 16 * (100 * n_letterless_words > 30 * n_words)::INT
            + 32 * (100 * n_upper_words > 50 * n_words)::INT
            + 64 * (100 * n_dup_lines > 50 * n_lines)::INT
            + 128 * (100 * n_repeat_words > 40 * n_words)::INT
            + 256 * (100 * n_dup_lines > 30 * n_lines)::INT AS failed_bits
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_bits % 4 > 0 AS base_failed,
    failed_bits IN (0, 128, 256) AS kept,
    n_letterless_words, n_upper_words, n_lines, failed_bits, 2 AS policy_version
FROM ledger
"""

REPEATED_SUBSTRINGS_SQL = f"""
WITH {_WORDS_CTE}, {_windows_cte(13)},
removed AS (
    SELECT row_no, unnest(range(place, place + 13)) AS place
    FROM (SELECT * FROM windows QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""
