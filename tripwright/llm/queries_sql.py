"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

PHRASE_COLLOCATIONS = r"""
WITH clauses AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
  )) AS clause FROM documents
), starts AS (
  SELECT lang, words, generate_subscripts(words, 1) AS start
  FROM (SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words FROM clauses)
), occurrences AS (
  SELECT lang, words[start : start + size - 1] AS words
  FROM starts, range(1, 6) AS sizes(size) WHERE start + size - 1 <= len(words)
), counts AS (
  SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100
), nested AS (
  SELECT lang, words[start : stop] AS words, max(f) AS longer
  FROM counts, range(1, 6) AS starts(start), range(1, 6) AS stops(stop)
  WHERE start < stop AND stop <= len(words) AND stop - start + 1 < len(words) GROUP BY ALL
), cuts AS (
  SELECT lang, words, f AS a, n, unnest(range(1, len(words))) AS k
  FROM counts LEFT JOIN nested USING (lang, words)
  JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
  WHERE coalesce(longer, 0) < f
), scored AS (
  SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
         (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
  FROM cuts
  JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[1 : k]
  JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1 : 5]
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
