"""The cleaning rules and reports restated as DuckDB SQL.

These statements are an independent second implementation of what the jobs
in this package return, written for DuckDB over the input tables registered
as views under their names.  Tests run both and compare the results; the
statements are never used by the jobs themselves.
"""

from __future__ import annotations

from paylens import vocab

_FULLWIDTH = "０１２３４５６７８９"
# Python's str.isspace() set, in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _fold(expr: str) -> str:
    return f"translate({expr}, {_q(_FULLWIDTH)}, '0123456789')"


def _any(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, {_q(w)})" for w in words) + ")"


def _first(expr: str, words) -> str:
    return "CASE " + " ".join(f"WHEN contains({expr}, {_q(w)}) THEN {_q(w)}" for w in words) + " END"


def _num(expr: str) -> str:
    return f"try_cast(nullif({expr}, '') AS DOUBLE)"


SALARY_PAIR = rf"([0-9]+){_WS}*-{_WS}*([0-9]+)"

# min/max/avg salary of a salary text, as three SELECT expressions over a column named salary.
_PARSE = f"""
  s AS (SELECT *, {_fold('salary')} AS _s FROM src),
  p AS (SELECT *, {_num(f"regexp_extract(_s, {_q(SALARY_PAIR)}, 1)")} AS _a,
                  {_num(f"regexp_extract(_s, {_q(SALARY_PAIR)}, 2)")} AS _b,
                  {_num("regexp_extract(_s, '[0-9]+', 0)")} AS _n FROM s),
  b AS (SELECT *,
          CASE WHEN _a IS NOT NULL THEN CASE WHEN _a > 1000 THEN _a ELSE _a * 1000 END
               WHEN _n <= 200 THEN _n * 1000 WHEN _n <= 9999 THEN floor(_n / 100) * 1000 END AS _lo,
          CASE WHEN _a IS NOT NULL THEN CASE WHEN _a > 1000 THEN _b ELSE _b * 1000 END
               WHEN _n <= 200 THEN _n * 1000 WHEN _n <= 9999 THEN (_n - 100 * floor(_n / 100)) * 1000 END AS _hi
        FROM p),
  m AS (SELECT *, CASE WHEN _lo <= 200000 AND _hi <= 200000 THEN least(_lo, _hi) END AS _low,
                  CASE WHEN _lo <= 200000 AND _hi <= 200000 THEN greatest(_lo, _hi) END AS _high FROM b),
  parsed AS (SELECT *, _low AS min_salary, _high AS max_salary, (_low + _high) / 2 AS avg_salary FROM m)
"""


def _city(expr: str) -> str:
    lines = f"list_transform(string_split({expr}, chr(10)), lambda l: regexp_replace(l, '^{_WS}+|{_WS}+$', '', 'g'))"
    head = "split_part(l, '·', 1)"
    value = (
        f"CASE WHEN contains(l, '·') AND {_any(head, vocab.CITIES)} THEN {head} "
        f"WHEN {_any('l', vocab.CITIES)} AND NOT {_any('l', vocab.COMPANY_WORDS)} THEN {_first('l', vocab.CITIES)} END"
    )
    hits = f"list_filter(list_transform({lines}, lambda l: {value}), lambda v: v IS NOT NULL)"
    return f"coalesce(list_extract({hits}, -1), {_q(vocab.UNKNOWN_CITY)})"


def _exp(expr: str) -> str:
    t = _fold(expr)
    a = _num(f"regexp_extract({t}, '([0-9]+)-([0-9]+)年', 1)")
    b = _num(f"regexp_extract({t}, '([0-9]+)-([0-9]+)年', 2)")
    single = _num(f"regexp_extract({t}, '([0-9]+)年', 1)")
    return (
        f"CASE WHEN {a} IS NOT NULL THEN ({a} + {b}) / 2 "
        f"WHEN contains({expr}, '应届') OR contains({expr}, '在校') THEN 0.5 "
        f"WHEN {single} IS NOT NULL THEN {single} ELSE 0.0 END"
    )


def _degree(expr: str) -> str:
    return (
        f"CASE WHEN contains({expr}, '学历不限') OR (contains({expr}, '学历要求') AND contains({expr}, '不限')) THEN 0 "
        f"WHEN contains({expr}, '博士') THEN 4 WHEN contains({expr}, '硕士') THEN 3 "
        f"WHEN contains({expr}, '本科') THEN 2 WHEN contains({expr}, '大专') THEN 1 ELSE 0 END"
    )


def _flags(text: str) -> str:
    return ", ".join(
        f"coalesce(CAST(contains({text}, {_q(s.lower())}) AS INTEGER), 0) AS {vocab.skill_column(s)}" for s in vocab.SKILLS
    )


_FLAG_NAMES = ", ".join(vocab.skill_column(s) for s in vocab.SKILLS)


def _label(expr: str) -> str:
    return "CASE " + " ".join(f"WHEN {expr} = {k} THEN {_q(v)}" for k, v in vocab.DEGREE_LABELS.items()) + f" ELSE {_q(vocab.OTHER_LABEL)} END"


def _tags() -> str:
    parts = " || ".join(f"CASE WHEN {vocab.skill_column(s)} = 1 THEN {_q(s + ',')} ELSE '' END" for s in vocab.SKILLS)
    return f"coalesce(nullif(rtrim({parts}, ','), ''), {_q(vocab.NO_SKILL_TAG)})"


def _clean_cte(source: str, id_cols: str) -> str:
    return f"""WITH src AS ({source}), {_PARSE},
  kept AS (SELECT * FROM parsed WHERE avg_salary > 2000 AND avg_salary < 50000),
  clean AS (
    SELECT {id_cols}, title, salary, {_city('raw_text')} AS city, raw_text,
           {_city('raw_text')} AS real_city, {_city('raw_text')} AS city_clean,
           min_salary, max_salary, avg_salary, {_exp('raw_text')} AS exp_years,
           {_degree('raw_text')} AS degree_value, {_flags("lower(title || ' ' || raw_text)")}
    FROM kept),
  labelled AS (SELECT *, {_label('degree_value')} AS degree_label, {_tags()} AS skill_tags FROM clean)"""


CLEAN = _clean_cte("SELECT row_no, title, salary, raw_text FROM postings_raw", "row_no")

CLEAN_POSTINGS = CLEAN + (
    "\nSELECT row_no, title, salary, city, raw_text, real_city, city_clean, min_salary, max_salary, avg_salary, "
    f"exp_years, degree_value, {_FLAG_NAMES} FROM clean"
)

EXTRACT_CITY = f"SELECT row_no, {_city('raw_text')} AS city_clean FROM postings_raw"

PARSE_SALARY = f"WITH src AS (SELECT row_no, salary FROM postings_raw), {_PARSE} SELECT row_no, min_salary, max_salary, avg_salary FROM parsed"

DROP_UNPARSED_SALARY = (
    f"WITH src AS (SELECT row_no, salary FROM postings_raw), {_PARSE} "
    "SELECT row_no, salary, avg_salary FROM parsed WHERE avg_salary IS NOT NULL"
)

FILTER_SALARY_BAND = (
    f"WITH src AS (SELECT row_no, salary FROM postings_raw), {_PARSE} "
    "SELECT row_no, avg_salary FROM parsed WHERE avg_salary > 2000 AND avg_salary < 50000"
)

PARSE_EXPERIENCE = f"SELECT row_no, {_exp('raw_text')} AS exp_years FROM postings_raw"

PARSE_DEGREE = f"SELECT row_no, {_degree('raw_text')} AS degree_value FROM postings_raw"

SKILL_FLAGS = "SELECT row_no, " + _flags("lower(title || ' ' || raw_text)") + " FROM postings_raw"

DEGREE_LABEL = CLEAN + "\nSELECT row_no, degree_value, degree_label FROM labelled"

SKILL_TAGS = CLEAN + "\nSELECT row_no, skill_tags FROM labelled"

EXPORT_VIEW = CLEAN + (
    "\nSELECT row_no, title, city_clean, degree_label, exp_years, min_salary, max_salary, avg_salary, skill_tags, raw_text "
    "FROM labelled WHERE avg_salary > 2000 AND avg_salary < 50000"
)

MARKET_KPIS = CLEAN + (
    "\nSELECT count(*) AS n_postings, CAST(trunc(avg(avg_salary)) AS BIGINT) AS mean_salary, "
    "CAST(trunc(median(avg_salary)) AS BIGINT) AS median_salary, "
    f"CAST(trunc(max(avg_salary) * {vocab.KPI_ANNUAL_MONTHS} / 10000) AS BIGINT) AS top_annual_wan, "
    "count(DISTINCT city_clean) AS n_cities FROM clean"
)

CITY_SALARY_RANKING = CLEAN + (
    "\nSELECT city_clean, avg(avg_salary) AS mean_salary, count(*) AS n FROM clean "
    "GROUP BY city_clean HAVING count(*) > 1 ORDER BY mean_salary, city_clean"
)

DEGREE_DISTRIBUTION = CLEAN + (
    "\nSELECT degree_label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM labelled "
    "GROUP BY degree_label ORDER BY n DESC, degree_label"
)

_PREMIUM_ROWS = " UNION ALL ".join(
    f"SELECT {_q(s)} AS skill, avg(CASE WHEN {vocab.skill_column(s)} = 1 THEN {{v}} END) "
    f"- avg(CASE WHEN {vocab.skill_column(s)} = 0 THEN {{v}} END) AS premium FROM {{t}}"
    for s in vocab.SKILLS
)

SKILL_PREMIUM = CLEAN + (
    "\nSELECT * FROM (" + _PREMIUM_ROWS.format(v="avg_salary", t="clean") + ") WHERE premium IS NOT NULL "
    "ORDER BY premium DESC, skill"
)

DISTINCT_CITIES = CLEAN + "\nSELECT DISTINCT city_clean FROM clean WHERE city_clean IS NOT NULL ORDER BY city_clean"

_EXPORT = ", export AS (SELECT * FROM labelled WHERE avg_salary > 2000 AND avg_salary < 50000)"

EXPORT_SUMMARY = CLEAN + _EXPORT + (
    "\nSELECT count(*) AS n_rows, CAST(trunc(avg(avg_salary)) AS BIGINT) AS mean_salary FROM export"
)

SALARY_BY_DEGREE_LABEL = CLEAN + _EXPORT + (
    "\nSELECT degree_label, avg(avg_salary) AS mean_salary FROM export GROUP BY degree_label ORDER BY mean_salary, degree_label"
)

SALARY_BOX_STATS = CLEAN + _EXPORT + """,
  q AS (SELECT degree_label, count(*) AS n, quantile_cont(avg_salary, 0.25) AS q1,
               quantile_cont(avg_salary, 0.5) AS median, quantile_cont(avg_salary, 0.75) AS q3
        FROM export WHERE degree_label IN ('大专', '本科', '硕士', '博士') GROUP BY degree_label),
  f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.degree_label, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN e.avg_salary >= f.lo_f THEN e.avg_salary END) AS whisker_low,
       max(CASE WHEN e.avg_salary <= f.hi_f THEN e.avg_salary END) AS whisker_high,
       count(CASE WHEN e.avg_salary < f.lo_f OR e.avg_salary > f.hi_f THEN 1 END) AS n_outliers
FROM f JOIN export e ON e.degree_label = f.degree_label
GROUP BY f.degree_label, f.n, f.q1, f.median, f.q3
ORDER BY list_position(['大专', '本科', '硕士', '博士'], f.degree_label)"""

DEGREE_CODE_COUNTS = CLEAN + "\nSELECT degree_value, count(*) AS n FROM clean GROUP BY degree_value ORDER BY degree_value"

SALARY_OUTLIER_COUNTS = CLEAN + (
    "\nSELECT count(CASE WHEN avg_salary > 50000 THEN 1 END) AS n_above, "
    "count(CASE WHEN avg_salary < 2000 THEN 1 END) AS n_below FROM clean"
)

_STATS = (
    ", stats AS (SELECT degree_value, avg(avg_salary) AS mean_salary, count(*) AS n, median(avg_salary) AS median_salary "
    "FROM clean WHERE degree_value > 0 AND avg_salary > 2000 AND avg_salary < 50000 GROUP BY degree_value)"
)

DEGREE_SALARY_STATS = CLEAN + _STATS + (
    f"\nSELECT degree_value, {_label('degree_value')} AS degree_label, mean_salary, n, median_salary "
    "FROM stats ORDER BY degree_value"
)

DEGREE_MONOTONICITY = CLEAN + _STATS + (
    "\nSELECT h.degree_value AS higher, l.degree_value AS lower, h.mean_salary AS mean_higher, "
    "l.mean_salary AS mean_lower, h.mean_salary > l.mean_salary AS passed "
    "FROM stats h JOIN stats l ON l.degree_value = h.degree_value - 1 "
    "WHERE h.degree_value IN (2, 3) ORDER BY higher"
)

FILTER_FUNNEL = f"""WITH src AS (SELECT salary, raw_text FROM postings_raw), {_PARSE},
  c AS (SELECT count(*) AS loaded, count(avg_salary) AS salary_parsed,
               count(CASE WHEN avg_salary > 2000 AND avg_salary < 50000 THEN 1 END) AS in_band,
               count(CASE WHEN avg_salary > 2000 AND avg_salary < 50000 AND {_degree('raw_text')} > 0 THEN 1 END) AS degree_known
        FROM parsed)
SELECT * FROM (
  SELECT 1 AS step, 'loaded' AS stage, loaded AS rows_left, 0 AS rows_removed FROM c
  UNION ALL SELECT 2, 'salary_parsed', salary_parsed, loaded - salary_parsed FROM c
  UNION ALL SELECT 3, 'in_band', in_band, salary_parsed - in_band FROM c
  UNION ALL SELECT 4, 'export_band', in_band, 0 FROM c
  UNION ALL SELECT 5, 'degree_known', degree_known, in_band - degree_known FROM c
  UNION ALL SELECT 6, 'below_50000', degree_known, 0 FROM c) ORDER BY step"""

CITY_SPOT_CHECK = CLEAN + "\nSELECT row_no, city_clean, raw_text FROM clean ORDER BY row_no DESC LIMIT 5"

TRAINING_GUARDS = CLEAN + (
    ", g AS (SELECT count(*) AS n_clean, count(CASE WHEN degree_value > 0 AND avg_salary < 50000 THEN 1 END) AS n_training, "
    "count(CASE WHEN degree_value > 0 AND avg_salary < 50000 AND degree_value = 0 THEN 1 END) AS n_degree0 FROM clean)"
    f"\nSELECT n_clean, n_training, n_clean >= {vocab.MIN_TRAINING_ROWS} AND n_training >= {vocab.MIN_TRAINING_ROWS} AS ok, "
    "n_degree0 > 0 AS degree0_features FROM g"
)

TRAINING_SET = CLEAN + (
    f"\nSELECT row_no, exp_years, city_clean, degree_value, {_FLAG_NAMES}, avg_salary FROM clean "
    "WHERE degree_value > 0 AND avg_salary < 50000"
)

# -- cards ---------------------------------------------------------------------


def _normalize(expr: str) -> str:
    s = f"upper(regexp_replace({_fold(expr)}, '[^\\p{{L}}\\p{{N}}.\\-]', '', 'g'))"
    ranged = f"regexp_extract({s}, '[0-9]+-[0-9]+K', 0)"
    lead = f"regexp_extract({s}, '^([0-9]+)K', 1)"
    n = _num(lead)
    head = f"CASE length({lead}) WHEN 4 THEN substr({lead}, 1, 2) WHEN 3 THEN substr({lead}, 1, 1) END"
    tail = f"CASE length({lead}) WHEN 4 THEN substr({lead}, 3, 2) WHEN 3 THEN substr({lead}, 2, 2) END"
    return (
        f"CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL WHEN {ranged} <> '' THEN {ranged} "
        f"WHEN {lead} = '' THEN NULL "
        f"WHEN {n} > 100 AND {head} IS NOT NULL AND CAST({head} AS INTEGER) < CAST({tail} AS INTEGER) "
        f"THEN {head} || '-' || {tail} || 'K' WHEN {n} <= 200 THEN {s} END"
    )


def _guess(expr: str) -> str:
    hits = f"list_filter(string_split({expr}, chr(10)), lambda l: length(l) < 10 AND {_any('l', vocab.GUESS_CITIES)})"
    return f"coalesce(list_extract({hits}, 1), {_q(vocab.UNKNOWN_CITY)})"


_CARDS = (
    "WITH cards AS (SELECT DISTINCT seq, card_text, salary_text FROM job_cards), "
    f"accepted AS (SELECT seq, card_text, {_normalize('salary_text')} AS salary_norm FROM cards), "
    "ok AS (SELECT * FROM accepted WHERE salary_norm IS NOT NULL), "
    "firsts AS (SELECT card_text, min(seq) AS seq, count(*) AS n_seen FROM ok GROUP BY card_text), "
    "ingested AS (SELECT f.seq, split_part(f.card_text, chr(10), 1) AS title, o.salary_norm AS salary, "
    f"{_guess('f.card_text')} AS city, f.card_text AS raw_text, f.n_seen FROM firsts f JOIN ok o ON o.seq = f.seq)"
)

NORMALIZE_SALARY_TEXT = (
    "SELECT seq, salary_text, " + _normalize("salary_text") + " AS salary_norm FROM (SELECT DISTINCT seq, salary_text FROM job_cards)"
)

REJECT_BAD_CARDS = _CARDS + " SELECT seq, card_text, salary_norm FROM ok"

GUESS_CITY_LINE = f"SELECT seq, {_guess('card_text')} AS city_guess FROM (SELECT DISTINCT seq, card_text FROM job_cards)"

CARD_TO_POSTING = _CARDS + (
    f" SELECT seq, split_part(card_text, chr(10), 1) AS title, salary_norm AS salary, {_guess('card_text')} AS city, "
    "card_text AS raw_text FROM ok"
)

DEDUP_POSTINGS = _CARDS + " SELECT i.raw_text AS card_text, i.seq, i.salary AS salary_norm, i.n_seen FROM ingested i"

INGEST_CARDS_BATCH = _CARDS + " SELECT seq, title, salary, city, raw_text FROM ingested"

TAKE_FIRST_POSTINGS = INGEST_CARDS_BATCH + " ORDER BY seq LIMIT 300"

CARDS_TO_CLEAN_TABLE = _clean_cte(_CARDS + " SELECT seq, title, salary, raw_text FROM ingested", "seq") + (
    "\nSELECT seq, title, salary, city, raw_text, real_city, city_clean, min_salary, max_salary, avg_salary, "
    f"exp_years, degree_value, {_FLAG_NAMES} FROM clean"
)

CITY_PAY_FROM_CARDS = _clean_cte(_CARDS + " SELECT seq, title, salary, raw_text FROM ingested", "seq") + (
    "\nSELECT city_clean, avg(avg_salary) AS mean_salary, count(*) AS n FROM clean "
    "GROUP BY city_clean HAVING count(*) > 1 ORDER BY mean_salary, city_clean"
)

# -- documents -------------------------------------------------------------------

_DOC_FLAGS = f"WITH d AS (SELECT doc_id, n_chars, {_flags('lower(text)')} FROM documents)"

DOCUMENTS_SKILL_TAGS = (
    _DOC_FLAGS + ", labelled AS (SELECT doc_id, " + _tags() + " AS skill_tags FROM d) SELECT doc_id, skill_tags FROM labelled"
)

DOCUMENTS_SKILL_PREMIUM = _DOC_FLAGS + (
    "\nSELECT * FROM (" + _PREMIUM_ROWS.format(v="n_chars", t="d") + ") WHERE premium IS NOT NULL ORDER BY premium DESC, skill"
)

DOCUMENTS_DEDUP = (
    "SELECT min(doc_id) AS doc_id, count(*) AS n_copies FROM documents WHERE text IS NOT NULL GROUP BY text"
)

SALARY_BY_EXPERIENCE = CLEAN + (
    "\nSELECT exp_years, count(*) AS n, avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary "
    "FROM clean GROUP BY exp_years ORDER BY exp_years"
)

CITY_DEGREE_SALARY = CLEAN + (
    "\nSELECT city_clean, degree_label, count(*) AS n, avg(avg_salary) AS mean_salary FROM labelled "
    "GROUP BY city_clean, degree_label HAVING count(*) > 1 ORDER BY city_clean, degree_label"
)

ORACLE_SQL = {
    "salary_by_experience": SALARY_BY_EXPERIENCE,
    "city_degree_salary": CITY_DEGREE_SALARY,
    "extract_city": EXTRACT_CITY,
    "parse_salary": PARSE_SALARY,
    "drop_unparsed_salary": DROP_UNPARSED_SALARY,
    "filter_salary_band": FILTER_SALARY_BAND,
    "parse_experience": PARSE_EXPERIENCE,
    "parse_degree": PARSE_DEGREE,
    "skill_flags": SKILL_FLAGS,
    "clean_postings": CLEAN_POSTINGS,
    "degree_label": DEGREE_LABEL,
    "skill_tags": SKILL_TAGS,
    "export_view": EXPORT_VIEW,
    "market_kpis": MARKET_KPIS,
    "city_salary_ranking": CITY_SALARY_RANKING,
    "degree_distribution": DEGREE_DISTRIBUTION,
    "skill_premium": SKILL_PREMIUM,
    "distinct_cities": DISTINCT_CITIES,
    "export_summary": EXPORT_SUMMARY,
    "salary_by_degree_label": SALARY_BY_DEGREE_LABEL,
    "salary_box_stats": SALARY_BOX_STATS,
    "degree_code_counts": DEGREE_CODE_COUNTS,
    "salary_outlier_counts": SALARY_OUTLIER_COUNTS,
    "degree_salary_stats": DEGREE_SALARY_STATS,
    "degree_monotonicity": DEGREE_MONOTONICITY,
    "filter_funnel": FILTER_FUNNEL,
    "city_spot_check": CITY_SPOT_CHECK,
    "training_guards": TRAINING_GUARDS,
    "training_set": TRAINING_SET,
    "normalize_salary_text": NORMALIZE_SALARY_TEXT,
    "reject_bad_cards": REJECT_BAD_CARDS,
    "guess_city_line": GUESS_CITY_LINE,
    "card_to_posting": CARD_TO_POSTING,
    "dedup_postings": DEDUP_POSTINGS,
    "ingest_cards_batch": INGEST_CARDS_BATCH,
    "take_first_postings": TAKE_FIRST_POSTINGS,
    "cards_to_clean_table": CARDS_TO_CLEAN_TABLE,
    "city_pay_from_cards": CITY_PAY_FROM_CARDS,
    "documents_skill_tags": DOCUMENTS_SKILL_TAGS,
    "documents_skill_premium": DOCUMENTS_SKILL_PREMIUM,
    "documents_dedup": DOCUMENTS_DEDUP,
}
