-- Each document's measurements, its failure bits in the order of the rules, and the verdicts.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS position
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) AS n_stutters,
           length(regexp_replace(text, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
           length(regexp_replace(text, '[^A-Z]', '', 'g')) AS n_capitals
    FROM texts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *,
           1 * (n_words < 10)::BIGINT
           + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 8 * (100 * n_dup_lines > 50 * len(lines))::BIGINT
           + 16 * (word_chars < 2 * n_words)::BIGINT
           + 32 * (word_chars > 15 * n_words)::BIGINT
           + 64 * (100 * n_letters < 50 * word_chars)::BIGINT
           + 128 * (100 * n_capitals > 50 * n_letters)::BIGINT
           + 256 * (100 * n_stutters > 30 * n_words)::BIGINT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_bits & 3 != 0 AS base_failed, failed_bits = 0 AS kept, failed_bits,
       3 AS policy_version
FROM judged
