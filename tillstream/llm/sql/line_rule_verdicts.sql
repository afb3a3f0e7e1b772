WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER text_order, lead(word, 2) OVER text_order] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS s(step)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars,
        len(regexp_extract_all(line, '[#*$%&|<>]')) AS symbols,
        len(regexp_extract_all(line, '[#*$%&<>!?]')) AS noise,
        len(regexp_extract_all(line, '\||\s[>»›·•/]\s')) AS separators
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
),
judged AS (
    SELECT *,
        noise > 3 AND 100 * noise > 15 * chars
            OR words > 0 AND words NOT BETWEEN 10 AND 100
                AND NOT regexp_matches(line, '[.!?:;…。！？：；।؟۔።]') AS punctuation,
        separators >= 2 AND words - separators <= 3 * (separators + 1)
            OR regexp_matches(line, '(?i)^[^\pL\pN]*(home|menu|search|log ?in|log ?out'
                || '|sign (in|up|out)|register|about( us)?|contact( us)?|next( page)?'
                || '|previous( page)?|back to top|skip to (main )?content|read more|share( this)?'
                || '|page \d+ of \d+)[^\pL\pN]*$') AS navigation,
        words <= 40 AND regexp_matches(line, '(?i)(uses?|use of|accept( all)?) cookies'
            || '|cookie (policy|settings|preferences)|verwende[nt] cookies'
            || '|utilis(e|ons) des cookies|utiliza(mos)? cookies|privacy policy'
            || '|terms (of use|of service|and conditions)|datenschutzerklärung'
            || '|politique de confidentialité|política de privacidad|(enable|requires) javascript'
            || '|javascript (is|must be) (disabled|required|enabled)'
            || '|(subscribe to|sign up for) our newsletter|follow us on|click here|lorem ipsum')
            AS boilerplate
    FROM lines
),
totals AS (
    SELECT doc_id,
        sum(words)::BIGINT AS n_words,
        sum(chars)::BIGINT AS word_chars,
        sum(symbols)::BIGINT AS n_symbols,
        count(*) FILTER (words > 0) - count(DISTINCT line) FILTER (words > 0) AS n_dup_lines,
        count(*) FILTER (punctuation) AS n_punctuation_lines,
        count(*) FILTER (navigation) AS n_navigation_lines,
        count(*) FILTER (boilerplate) AS n_boilerplate_lines,
        sum(if(punctuation OR navigation OR boilerplate, chars, 0))::BIGINT AS lost_chars,
        coalesce(any_value(n_repeat_words), 0) AS repeat_words
    FROM judged LEFT JOIN repeats USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeat_words AS n_repeat_words,
    n_words < 50 OR 100 * repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * lost_chars <= 40 * word_chars AS kept,
    n_punctuation_lines, n_navigation_lines, n_boilerplate_lines, lost_chars
FROM totals
