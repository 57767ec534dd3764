"""Regex patterns and common table expressions (CTEs) shared by the SQL queries."""

TOKEN_PATTERN = r"'[^ \t\n\r\f]+'"
WORD_PATTERN = r"'[^ \t\n\r\f,.\-]+'"

PLOT_WORDS_CTE = f"""
plot_words AS (
    SELECT plot_id, movie_id, added_at, pos::INTEGER AS pos, token, lower(token) AS word
    FROM (
        SELECT plot_id, movie_id, added_at,
               unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
        FROM (SELECT *, regexp_extract_all(text, {WORD_PATTERN}) AS tokens FROM plots)
    )
)"""

FILTERED_WORDS_CTE = f"""{PLOT_WORDS_CTE},
kept_words AS (SELECT * FROM plot_words ANTI JOIN stop_words USING (word))"""

TERM_FREQ_CTE = f"""{PLOT_WORDS_CTE},
counts AS (SELECT word, movie_id, count(*) AS tf FROM plot_words GROUP BY ALL)"""

FILTERED_TERM_FREQ_CTE = f"""{FILTERED_WORDS_CTE},
kept_counts AS (SELECT word, movie_id, count(*) AS tf FROM kept_words GROUP BY ALL)"""

TFIDF_CTE = f"""{FILTERED_TERM_FREQ_CTE},
tfidf AS (
    SELECT *, tf * ln(1 + (SELECT count(DISTINCT movie_id) FROM kept_counts)
                          / count(*) OVER (PARTITION BY word)) AS score
    FROM kept_counts
)"""

POSTINGS_EXPR = "string_agg(movie_id || ',' || tf, ' ' ORDER BY movie_id) AS postings"

TOKEN_COUNT_EXPR = f"coalesce(len(regexp_extract_all(text, {TOKEN_PATTERN})), 0)"

UTC_DAY_EXPR = "make_timestamp(epoch_us(added_at))::DATE"

DUMP_PLOTS_CTE = f"""
dump_plots AS (
    SELECT line, pieces, try_cast(pieces[1] AS BIGINT) AS movie_id
    FROM (SELECT line, regexp_extract_all(line, {TOKEN_PATTERN}) AS pieces FROM plot_lines)
    WHERE regexp_full_match(pieces[1], '[+-]?[0-9]+') AND movie_id IS NOT NULL
)"""

DUMP_WORDS_CTE = f"""
dump_tokens AS (
    SELECT tokens, try_cast(tokens[1] AS BIGINT) AS movie_id
    FROM (SELECT regexp_extract_all(line, {WORD_PATTERN}) AS tokens FROM plot_lines)
    WHERE regexp_full_match(tokens[1], '[+]?[0-9]+') AND movie_id IS NOT NULL
),
dump_words AS (SELECT movie_id, lower(unnest(tokens[2:])) AS word FROM dump_tokens),
dump_counts AS (SELECT word, movie_id, count(*) AS tf FROM dump_words GROUP BY ALL)"""

DUMP_FIELDS_CTE = """
movie_fields AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM movie_lines),
character_fields AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM character_lines)"""

TAGGED_UNION_CTE = f"""{DUMP_FIELDS_CTE},
tagged AS (
    SELECT f[1] AS id, 1 AS tag, f[3] AS val FROM movie_fields WHERE len(f) >= 3
    UNION ALL
    SELECT f[1], 2, f[9] FROM character_fields WHERE len(f) >= 9
)"""

GENRES_CTE = """
genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(genres) AS genre FROM movies)
    WHERE genre IS NOT NULL
)"""

MOVIE_METADATA_CTE = """
facts AS (
    SELECT movie_id, min(title) AS title, min(release_year) AS release_year,
           (floor(min(release_year) / 10) * 10)::INTEGER AS decade
    FROM movies GROUP BY movie_id
)"""

ROLES_CTE = """
roles AS (
    SELECT DISTINCT movie_id, actor_id FROM credits
    WHERE movie_id IS NOT NULL AND actor_id IS NOT NULL
)"""

SEARCH_WORDS_CTE = f"""
search_words AS (
    SELECT search_id, lower(unnest(tokens)) AS word,
           generate_subscripts(tokens, 1) AS nth, len(tokens) AS n_words
    FROM (SELECT search_id, regexp_extract_all(terms, {WORD_PATTERN}) AS tokens FROM saved_searches)
),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n_wanted
    FROM (SELECT DISTINCT search_id, word FROM search_words)
),
unwanted AS (
    SELECT search_id, lower(unnest(regexp_extract_all(without_terms, {WORD_PATTERN}))) AS word
    FROM saved_searches
)"""

EDITED_PLOTS_CTE = f"""
winners AS (
    SELECT * FROM plot_edits
    QUALIFY row_number() OVER (PARTITION BY plot_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited_plots AS (
    SELECT plot_id, movie_id, text, edit_id AS last_edit_id FROM winners WHERE NOT deleted
    UNION ALL
    SELECT plot_id, movie_id, text, NULL FROM plots ANTI JOIN winners USING (plot_id)
),
edited_words AS (
    SELECT movie_id, lower(unnest(regexp_extract_all(text, {WORD_PATTERN}))) AS word FROM edited_plots
)"""
