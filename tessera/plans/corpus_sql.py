"""DuckDB statements that state the results of the corpus jobs independently.

They read the same tables, registered as views named ``corpus_files`` and
``stop_words``, and serve as test oracles: each constant is named for what it
computes and has the columns of the job of the same name.
"""

# Terms of every file: lower-cased letter/digit/underscore runs.
_TOKENS = r"""
tokens AS (
  SELECT path AS doc, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]+')) AS term
  FROM corpus_files
)"""

CORPUS_PHRASES_SQL = r"""
WITH texts AS (SELECT regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]+') AS t FROM corpus_files),
pairs AS (
  SELECT a, b, count(*) AS n
  FROM (SELECT unnest(t[:-2]) AS a, unnest(t[2:]) AS b FROM texts WHERE len(t) > 1) GROUP BY a, b
),
tables AS (
  SELECT a, b, n::DOUBLE AS n, sum(n) OVER (PARTITION BY a)::DOUBLE AS r, sum(n) OVER (PARTITION BY b)::DOUBLE AS c,
         sum(n) OVER ()::DOUBLE AS total
  FROM pairs
),
scored AS (
  SELECT *, 2 * (n * ln(n * total / (r * c))
    + CASE WHEN r > n THEN (r - n) * ln((r - n) * total / (r * (total - c))) ELSE 0 END
    + CASE WHEN c > n THEN (c - n) * ln((c - n) * total / ((total - r) * c)) ELSE 0 END
    + CASE WHEN total - r - c + n > 0
           THEN (total - r - c + n) * ln((total - r - c + n) * total / ((total - r) * (total - c))) ELSE 0 END) AS score
  FROM tables
)
SELECT a AS first_term, b AS second_term, n::BIGINT AS n, score FROM scored
WHERE n >= 3 AND n > r * c / total AND score >= 10.83
  AND regexp_matches(a, '^[0-9a-z]') AND regexp_matches(b, '^[0-9a-z]')
  AND a NOT IN (SELECT word FROM stop_words) AND b NOT IN (SELECT word FROM stop_words)
"""

_TOKENS_CASED = r"""
tokens AS (
  SELECT path AS doc, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+')) AS term
  FROM corpus_files
)"""

_CELLS = """
cells AS (
  SELECT term, doc, count(*)::BIGINT AS freq
  FROM tokens
  WHERE regexp_matches(term, '^[0-9a-z]') AND term NOT IN (SELECT word FROM stop_words)
  GROUP BY term, doc
)"""

_ALL_CELLS = """
cells AS (
  SELECT term, doc, count(*)::BIGINT AS freq
  FROM tokens
  WHERE regexp_matches(term, '^[0-9a-z]')
  GROUP BY term, doc
)"""

_FILTERED = """
filtered AS (SELECT * FROM cells WHERE freq >= 3),
lens AS (SELECT doc, sum(freq)::BIGINT AS doc_len FROM filtered GROUP BY doc),
dfs AS (SELECT term, count(*)::BIGINT AS doc_freq FROM filtered GROUP BY term),
size AS (SELECT count(*)::BIGINT AS n_docs FROM lens),
stats AS (
  SELECT f.term, f.doc, f.freq, l.doc_len, d.doc_freq, s.n_docs
  FROM filtered f JOIN lens l USING (doc) JOIN dfs d USING (term) CROSS JOIN size s
)"""

_CHAIN = f"WITH {_TOKENS},{_CELLS},{_FILTERED}"

_TRUNCATED = "round(((freq * 1000000) // doc_len) * log10(n_docs // doc_freq) / 1000000, 6)"
_EXACT = "round((freq / doc_len) * log10(n_docs / doc_freq), 6)"

_SIZES = """
sizes AS (
  SELECT split_part(path, '/', 1) AS category, count(*)::BIGINT AS category_docs
  FROM corpus_files GROUP BY 1
)"""


def _averages(score: str) -> str:
    return f"""{_CHAIN},{_SIZES},
scores AS (SELECT term, doc, {score} AS tfidf FROM stats),
sums AS (
  SELECT split_part(doc, '/', 1) AS category, term, sum(round(tfidf * 1000000)::BIGINT) AS micro_sum
  FROM scores GROUP BY 1, 2
),
averages AS (
  SELECT category, term, ((2 * micro_sum + category_docs) // (2 * category_docs)) / 1000000 AS avg_tfidf
  FROM sums JOIN sizes USING (category)
)"""


def _top(score: str) -> str:
    return f"""{_averages(score)}
SELECT category, rank::INTEGER AS rank, term, avg_tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_tfidf DESC, term) AS rank FROM averages
) WHERE rank <= 5"""


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM corpus_files)
GROUP BY word
"""

CORPUS_LINES_SQL = r"""
WITH parts AS (
  SELECT path, string_split_regex(text, '\r\n|\r|\n') AS lines FROM corpus_files
), kept AS (
  SELECT path, CASE WHEN lines[-1] = '' THEN lines[1:len(lines) - 1] ELSE lines END AS lines FROM parts
)
SELECT path, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line FROM kept
"""

DOC_PATH_FIELDS_SQL = r"""
SELECT path AS doc, split_part(path, '/', 1) AS category,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(path, '^.*/', ''), '\.txt$', ''), '[0-9]+')
            THEN TRY_CAST(regexp_replace(regexp_replace(path, '^.*/', ''), '\.txt$', '') AS BIGINT) END AS doc_no
FROM corpus_files
"""

TERM_DOC_COUNTS_SQL = f"WITH {_TOKENS},{_CELLS} SELECT term, doc, freq FROM cells"

TERM_DOC_COUNTS_CASE_SENSITIVE_SQL = f"WITH {_TOKENS_CASED},{_CELLS} SELECT term, doc, freq FROM cells"

TERM_DOC_COUNTS_ALL_TERMS_SQL = f"WITH {_TOKENS},{_ALL_CELLS} SELECT term, doc, freq FROM cells"

FILTERED_TERM_DOC_COUNTS_SQL = f"WITH {_TOKENS},{_CELLS} SELECT term, doc, freq FROM cells WHERE freq >= 3"

TERM_TOTALS_SQL = f"WITH {_TOKENS},{_CELLS} SELECT term, sum(freq)::BIGINT AS total FROM cells GROUP BY term"

TOP_TERMS_SQL = f"""WITH {_TOKENS},{_CELLS},
totals AS (SELECT term, sum(freq)::BIGINT AS total FROM cells GROUP BY term)
SELECT rank::INTEGER AS rank, term, total FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, term) AS rank FROM totals
) WHERE rank <= 10"""

MATRIX_TEXT_EXPORT_SQL = f"""WITH {_TOKENS},{_CELLS}
SELECT term || ' ' || doc || ' ' || freq::VARCHAR AS line FROM cells"""

MATRIX_TEXT_IMPORT_SQL = f"""WITH {_TOKENS},{_CELLS}
SELECT term, doc, freq FROM cells WHERE NOT regexp_matches(doc, '[ \t]')"""

DOC_LENGTHS_SQL = f"{_CHAIN} SELECT doc, doc_len FROM lens"

CELLS_WITH_DOC_LENGTH_SQL = f"{_CHAIN} SELECT term, doc, freq, doc_len FROM stats"

DOC_FREQUENCIES_SQL = f"{_CHAIN} SELECT term, doc_freq FROM dfs"

CELLS_WITH_DOC_FREQUENCY_SQL = f"{_CHAIN} SELECT term, doc, freq, doc_len, doc_freq FROM stats"

CORPUS_SIZE_SQL = f"{_CHAIN} SELECT n_docs FROM size"

TFIDF_SCORES_SQL = f"{_CHAIN} SELECT term, doc, {_TRUNCATED} AS tfidf FROM stats"

TFIDF_SCORES_EXACT_SQL = f"{_CHAIN} SELECT term, doc, {_EXACT} AS tfidf FROM stats"

CATEGORY_SIZES_SQL = f"WITH {_SIZES} SELECT category, category_docs FROM sizes"

CATEGORY_AVG_TFIDF_SQL = f"{_averages(_TRUNCATED)} SELECT category, term, avg_tfidf FROM averages"

CATEGORY_TOP_TERMS_SQL = _top(_TRUNCATED)

CATEGORY_TOP_TERMS_EXACT_SQL = _top(_EXACT)
