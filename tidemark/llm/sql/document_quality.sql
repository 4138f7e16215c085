WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), phrases AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS places
    FROM repeated, range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND n_symbols <= 0.04::DOUBLE * length(body)
        AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.35::DOUBLE * length(body)
        AND 2 * len(regexp_extract_all(body, '[\p{N}\p{P}]')) <= length(body) AS kept
FROM texts LEFT JOIN covered USING (doc_id)
