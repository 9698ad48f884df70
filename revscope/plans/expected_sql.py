"""Expected results of the named queries, stated as SQL (DuckDB dialect).

Each constant is one self-contained statement over views named after the
tables (``review_lines``, ``review_update_lines``, ``sentiment_lexicon``,
``spelling_dictionary``). They are written independently of the Spark plans:
brute-force where the Spark job is clever (spelling candidates by scanning
every dictionary word, negation by ``lag``), so that agreement means something.
``EXPECTED_SQL`` maps query names to them.
"""

from __future__ import annotations

from revscope.operators.parse import CORE, FIELD_NAMES, FULL, TEXT

_INT = r"^\s*([+-]?)(?:(\d+)(?:\.\d*)?|\.\d+)\s*$"
_TRUE = r"(?i)^\s*(true|t|yes|y|1)\s*$"
_FALSE = r"(?i)^\s*(false|f|no|n|0)\s*$"
_DOUBLE = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?[df]?|nan|inf|infinity)\s*$"
_WORD = r"[\p{L}\p{Nd}\p{No}]"
_EDGE = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def _int(x: str, kind: str = "INTEGER") -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_INT}') THEN TRY_CAST("
            f"regexp_extract({x}, '{_INT}', 1) || '0' || regexp_extract({x}, '{_INT}', 2)"
            f" AS {kind}) END)")


def _bool(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_TRUE}') THEN TRUE "
            f"WHEN regexp_full_match({x}, '{_FALSE}') THEN FALSE END)")


def _double(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_DOUBLE}') THEN TRY_CAST("
            f"regexp_replace(trim({x}, ' \t\n\r\f' || chr(11)), '[dDfF]$', '') AS DOUBLE) END)")


def _check(x: str, kind: str) -> str:
    if kind == "present":
        return f"({x} IS NOT NULL)"
    if kind == "int":
        return f"coalesce({_int(x)} IS NOT NULL, FALSE)"
    if kind == "boolean":
        return f"coalesce({_bool(x)} IS NOT NULL, FALSE)"
    return f"coalesce(regexp_full_match({x}, '{_DOUBLE}'), FALSE)"


def _profile_rows(profile, table: str = "review_lines") -> str:
    checks = " AND ".join(_check(f"f[{p + 1}]", k) for p, k in profile.checks.items())
    cols = ", ".join(f'f[{p + 1}] AS "{FIELD_NAMES[p]}"' for p in profile.keep)
    return (f"(SELECT {cols} FROM (SELECT string_split(value, ',') AS f FROM {table}) "
            f"WHERE {checks})")


CORE_ROWS = _profile_rows(CORE)
FULL_ROWS = _profile_rows(FULL)
TEXT_ROWS = _profile_rows(TEXT)
FULL_LATER_ROWS = _profile_rows(FULL, "review_update_lines")

_COUNTS = (f"count(*) FILTER (WHERE {_bool('recommended')}) AS recommended_count, "
           f"count(*) FILTER (WHERE NOT {_bool('recommended')}) AS not_recommended_count")
_PCT = ("recommended_count / nullif(recommended_count + not_recommended_count, 0) * 100 "
        "AS percentage_liked")


def _approval(rows: str, keys: str) -> str:
    return (f"SELECT *, {_PCT} FROM (SELECT {keys}, {_COUNTS} FROM {rows} r GROUP BY ALL)")


VOTE_COUNTS_BY_APP = f"SELECT app_id, {_COUNTS} FROM {CORE_ROWS} GROUP BY app_id"
APPROVAL_BY_APP = _approval(CORE_ROWS, "app_id")
APPROVAL_BY_APP_FULL = _approval(FULL_ROWS, "app_id")
APPROVAL_BY_APP_LANGUAGE = _approval(CORE_ROWS, "app_id, language")
APPROVAL_BY_PURCHASE_SOURCE = _approval(
    FULL_ROWS, f"app_id, {_bool('steam_purchase')} AS steam_purchase, "
               f"{_bool('received_for_free')} AS received_for_free")
_MONTH = f"strftime(to_timestamp({_int('timestamp_created', 'BIGINT')})::TIMESTAMP, '%Y-%m')"
APPROVAL_BY_MONTH = _approval(FULL_ROWS, f"app_id, {_MONTH} AS month")
RECOMMENDED_VALUES_BY_APP = (
    f"SELECT app_id, list_sort(list(recommended)) AS recommended_values "
    f"FROM {FULL_ROWS} GROUP BY app_id")
REVIEWS_WITH_APPROVAL = (
    f"SELECT r.app_id, r.index, r.app_name, r.review_id, r.language, r.review, r.recommended, "
    f"r.votes_helpful, r.comment_count, r.steam_purchase, r.authorPlaytime_forever, "
    f"a.recommended_count, a.not_recommended_count, a.percentage_liked "
    f"FROM {CORE_ROWS} r LEFT JOIN ({APPROVAL_BY_APP}) a USING (app_id)")
TOP_APPS_BY_APPROVAL = (
    f"SELECT CAST(row_number() OVER (ORDER BY percentage_liked DESC NULLS LAST, reviews DESC, "
    f"app_id) AS INTEGER) AS rank, app_id, percentage_liked, reviews FROM (SELECT app_id, "
    f"percentage_liked, recommended_count + not_recommended_count AS reviews FROM "
    f"({APPROVAL_BY_APP})) QUALIFY rank <= 10")

# -- development over time ---------------------------------------------------
_CREATED = _int("timestamp_created", "BIGINT")
_VOTES = f"(SELECT *, {_CREATED} AS created, {_bool('recommended')} AS liked FROM {FULL_ROWS})"
APPROVAL_WHEN_WRITTEN = (
    "SELECT index, review_id, app_id, created, liked AS recommended, yes, no, yes / nullif(yes + no, 0) * 100 "
    "FROM (SELECT *, count(*) FILTER (WHERE liked) OVER earlier AS yes, count(*) FILTER (WHERE NOT liked) OVER earlier AS no "
    f"FROM {_VOTES} WINDOW earlier AS (PARTITION BY app_id ORDER BY created RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))")
ADJUSTED_APPROVAL_BY_APP = (
    "WITH games AS (SELECT app_id, recommended_count AS y, recommended_count + not_recommended_count AS n, percentage_liked "
    f"FROM ({APPROVAL_BY_APP_FULL})), mean AS (SELECT sum(y) / sum(n) AS m FROM games), fit AS (SELECT any_value(m) AS m, "
    "(sum(n * (y / n - m) ** 2) - (count(*) - 1) * any_value(m * (1 - m))) / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) "
    "AS v FROM games, mean) SELECT app_id, n, percentage_liked, CASE WHEN v > 0 THEN (y + greatest(m * (1 - m) / v - 1, 0) * m) "
    "/ (n + greatest(m * (1 - m) / v - 1, 0)) ELSE m END * 100 FROM games, fit")
STREAMING_REVIEW_BURSTS = (
    "SELECT app_id, min(created), max(created), count(*), count(*) FILTER (WHERE liked) FROM (SELECT *, sum(new) OVER "
    "(PARTITION BY app_id ORDER BY created RANGE UNBOUNDED PRECEDING) AS burst FROM (SELECT *, CASE WHEN created - lag(created) OVER "
    f"(PARTITION BY app_id ORDER BY created) < 3600 THEN 0 ELSE 1 END AS new FROM {_VOTES})) GROUP BY app_id, burst")

# -- parsing -----------------------------------------------------------------
SPLIT_LINE_FIELDS = (
    "SELECT value, string_split(value, ',') AS fields, "
    "CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields FROM review_lines")
FIELD_COUNT_HISTOGRAM = (
    "SELECT CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields, count(*) AS line_count "
    "FROM review_lines GROUP BY 1")
PARSE_FULL_PROFILE = f"SELECT * FROM {FULL_ROWS}"
PARSE_CORE_PROFILE = f"SELECT * FROM {CORE_ROWS}"
PARSE_TEXT_PROFILE = f"SELECT * FROM {TEXT_ROWS}"
_FIRST_BAD = "coalesce(" + ", ".join(
    f"CASE WHEN NOT {_check(f'f[{p + 1}]', k)} THEN {p} END" for p, k in FULL.checks.items()
) + ")"
REJECTED_LINES_REPORT = (
    f"SELECT value, CAST(len(f) AS INTEGER) AS n_fields, CAST({_FIRST_BAD} AS INTEGER) "
    f"AS first_bad_position FROM (SELECT value, string_split(value, ',') AS f FROM review_lines) "
    f"WHERE {_FIRST_BAD} IS NOT NULL")
PARSE_PROFILE_SUMMARY = (
    f"SELECT profile, lines, kept, lines - kept AS rejected FROM ("
    f"SELECT 'full' AS profile, (SELECT count(*) FROM review_lines) AS lines, "
    f"(SELECT count(*) FROM {FULL_ROWS}) AS kept UNION ALL "
    f"SELECT 'core', (SELECT count(*) FROM review_lines), (SELECT count(*) FROM {CORE_ROWS}) "
    f"UNION ALL SELECT 'text', (SELECT count(*) FROM review_lines), "
    f"(SELECT count(*) FROM {TEXT_ROWS}))")

_TYPES = {
    "int": "INTEGER", "bigint": "BIGINT",
}


def _typed(name: str) -> str:
    from revscope.operators.parse import TYPED

    kind = TYPED.get(name)
    if kind in ("int", "bigint"):
        return f'{_int(name, _TYPES[kind])} AS "{name}"'
    if kind == "boolean":
        return f'{_bool(name)} AS "{name}"'
    if kind == "double":
        return f'{_double(name)} AS "{name}"'
    return f'"{name}"'


TYPED_REVIEWS = f"SELECT {', '.join(_typed(n) for n in FIELD_NAMES)} FROM {FULL_ROWS}"
_DOUBLES = ("weighted_vote_score", "authorPlaytime_forever", "authorPlaytime_last_two_weeks",
            "authorPlaytime_at_review", "authorLast_played")
COMPLETE_TYPED_REVIEWS = (
    f"SELECT * FROM ({TYPED_REVIEWS}) WHERE "
    + " AND ".join(f'"{n}" IS NOT NULL' for n in FIELD_NAMES) + " AND "
    + " AND ".join(f'NOT isnan("{n}")' for n in _DOUBLES))
PREVIEW_FIRST_ROWS = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_int('index')} NULLS LAST, "
    f"{_int('review_id')} NULLS LAST, review) AS INTEGER) AS pos, * FROM {CORE_ROWS} "
    f"QUALIFY pos <= 20")

# -- reports -----------------------------------------------------------------
_DAY = f"CAST(to_timestamp({_int('timestamp_created', 'BIGINT')}) AT TIME ZONE 'UTC' AS DATE)"
REVIEW_VOLUME_BY_DAY = (
    f"SELECT {_DAY} AS day, count(*) AS reviews, count(*) FILTER (WHERE {_bool('recommended')}) "
    f"AS recommended FROM {FULL_ROWS} GROUP BY 1")
MOST_HELPFUL_REVIEWS_PER_APP = (
    f"SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY "
    f"{_int('votes_helpful')} DESC NULLS LAST, {_int('review_id')} NULLS LAST, index) AS INTEGER)"
    f" AS rank, review_id, index, {_int('votes_helpful')} AS votes_helpful, review "
    f"FROM (SELECT DISTINCT * FROM {FULL_ROWS}) QUALIFY rank <= 3")
AUTHOR_REVIEW_SUMMARY = (
    f"SELECT authorSteamid, count(DISTINCT review_id) AS reviews, count(DISTINCT app_id) AS apps, "
    f"count(DISTINCT review_id) FILTER (WHERE {_bool('recommended')}) AS recommended "
    f"FROM {FULL_ROWS} GROUP BY 1")
_PLAY = _double("authorPlaytime_forever")
PLAYTIME_BY_RECOMMENDATION = (
    f"SELECT app_id, {_bool('recommended')} AS recommended, count(*) AS reviews, "
    f"avg(p) AS avg_playtime, min(p) AS min_playtime, max(p) AS max_playtime FROM ("
    f"SELECT *, CASE WHEN NOT isnan({_PLAY}) AND NOT isinf({_PLAY}) THEN {_PLAY} END AS p "
    f"FROM {CORE_ROWS}) GROUP BY 1, 2")
EDITED_REVIEWS = (
    f"SELECT index, review_id, app_id, {_int('timestamp_created', 'BIGINT')} AS created, "
    f"{_int('timestamp_updated', 'BIGINT')} AS updated, {_bool('recommended')} AS recommended "
    f"FROM (SELECT DISTINCT * FROM {FULL_ROWS}) WHERE updated > created")
DUPLICATE_LINES_REPORT = (
    "SELECT value, count(*) AS occurrences FROM review_lines GROUP BY value HAVING count(*) >= 2")
REPEATED_REVIEW_IDS = (
    f"SELECT review_id, count(DISTINCT index) AS n_indexes, list_sort(list(DISTINCT index)) "
    f"AS indexes FROM {FULL_ROWS} GROUP BY review_id HAVING count(DISTINCT index) >= 2")
APP_NAME_VARIANTS = (
    f"SELECT {_int('app_id')} AS app_num, list_sort(list(DISTINCT app_id)) AS id_texts, "
    f"list_sort(list(DISTINCT app_name)) AS names, count(*) AS reviews FROM {CORE_ROWS} "
    f"GROUP BY 1 HAVING count(DISTINCT app_id) > 1 OR count(DISTINCT app_name) > 1")
REVIEW_LENGTH_BY_APP = (
    f"SELECT app_id, count(*) AS reviews, avg(length(review)) AS avg_chars, "
    f"CAST(max(length(review)) AS INTEGER) AS max_chars, count(*) FILTER (WHERE review = '') "
    f"AS empty_reviews FROM {CORE_ROWS} GROUP BY app_id")
_ALL = ", ".join(f'"{n}"' for n in FIELD_NAMES)
DUMP_CHANGES = (
    f"WITH later AS (SELECT DISTINCT * FROM {FULL_LATER_ROWS}), base AS (SELECT * FROM {FULL_ROWS}),"
    f" classified AS (SELECT l.*, CASE "
    f"WHEN NOT EXISTS (SELECT 1 FROM base b WHERE b.index = l.index) THEN 'new' "
    f"WHEN EXISTS (SELECT 1 FROM base b WHERE " + " AND ".join(
        f'b."{n}" = l."{n}"' for n in FIELD_NAMES) + ") THEN 'unchanged' ELSE 'changed' END AS change"
    f" FROM later l) SELECT l.index, l.review_id, l.change, (l.change = 'changed' AND EXISTS ("
    f"SELECT 1 FROM base b WHERE b.index = l.index AND "
    f"{_bool('b.recommended')} = NOT {_bool('l.recommended')})) AS flipped FROM classified l")

# -- text and sentiment ------------------------------------------------------
_SENTS = (f"list_filter(list_transform(regexp_extract_all(review, '[^.!?]+[.!?]*'), "
          f"lambda s: regexp_replace(s, '{_EDGE}', '', 'g')), lambda s: regexp_matches(s, '{_WORD}'))")
_TOKS = f"regexp_extract_all(lower(sentence), '{_WORD}+')"
_CORE_IDS = f"(SELECT row_number() OVER () AS rid, * FROM {CORE_ROWS})"
SENTENCES = (
    f"(SELECT rid, index, review_id, app_id, review, recommended, language, "
    f"unnest(sl) AS sentence, CAST(generate_subscripts(sl, 1) - 1 AS INTEGER) AS sentence_no "
    f"FROM (SELECT *, {_SENTS} AS sl FROM {_CORE_IDS}))")
TOKENS = (
    f"(SELECT rid, index, review_id, app_id, sentence_no, unnest(tl) AS token, "
    f"CAST(generate_subscripts(tl, 1) - 1 AS INTEGER) AS token_no "
    f"FROM (SELECT *, {_TOKS} AS tl FROM {SENTENCES}))")
REVIEW_DOCUMENTS = (
    f"SELECT index, review_id, review AS document, CAST(length(review) AS INTEGER) AS n_chars, "
    f"0 AS begin, CAST(length(review) - 1 AS INTEGER) AS \"end\" FROM {CORE_ROWS}")
REVIEW_SENTENCES = f"SELECT index, review_id, sentence_no, sentence FROM {SENTENCES}"
SENTENCE_TOKENS = f"SELECT index, review_id, sentence_no, token_no, token FROM {TOKENS}"
CORPUS_DICTIONARY = (
    f"SELECT token AS word, count(*) AS freq FROM {TOKENS} GROUP BY 1 HAVING count(*) >= 50")
_FIXES = (
    f"(SELECT token, corrected FROM (SELECT c.token, d.word AS corrected, row_number() OVER "
    f"(PARTITION BY c.token ORDER BY d.freq DESC, d.word) AS rn FROM (SELECT DISTINCT token "
    f"FROM {TOKENS} WHERE regexp_full_match(token, '[\\x00-\\x7F]{{4,20}}') AND token NOT IN "
    f"(SELECT word FROM spelling_dictionary)) c JOIN spelling_dictionary d ON "
    f"abs(length(c.token) - length(d.word)) <= 1 AND levenshtein(c.token, d.word) = 1) "
    f"WHERE rn = 1)")
SPELLING_CORRECTIONS = (
    f"SELECT f.token, f.corrected, count(*) AS occurrences FROM {TOKENS} t JOIN {_FIXES} f "
    f"USING (token) GROUP BY ALL")
_LEXICON = (
    f"(SELECT term, sum(weight) AS weight FROM (SELECT DISTINCT "
    f"lower(regexp_replace(term, '{_EDGE}', '', 'g')) AS term, weight FROM sentiment_lexicon) "
    f"GROUP BY term)")
_TERMS = (
    f"(SELECT *, CASE WHEN lag(ctok) OVER (PARTITION BY rid, sentence_no ORDER BY token_no) "
    f"IN ('not', 'no', 'never') THEN 'not_' || ctok ELSE ctok END AS term FROM "
    f"(SELECT t.*, coalesce(f.corrected, t.token) AS ctok FROM {TOKENS} t "
    f"LEFT JOIN {_FIXES} f USING (token)))")
_LABEL = ("CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' "
          "WHEN score = 0 THEN 'neutral' END")
_SCORES = (
    f"(SELECT rid, sentence_no, CAST(sum(coalesce(l.weight, 0)) AS BIGINT) AS score "
    f"FROM {_TERMS} x LEFT JOIN {_LEXICON} l USING (term) GROUP BY rid, sentence_no)")
SENTENCE_SCORES = (
    f"SELECT s.index, s.review_id, s.sentence_no, c.score, {_LABEL} AS label "
    f"FROM {SENTENCES} s JOIN {_SCORES} c USING (rid, sentence_no)")
_FIRST = (
    f"(SELECT r.*, {_LABEL} AS predicted_sentiment FROM {_CORE_IDS} r LEFT JOIN "
    f"(SELECT rid, score FROM {_SCORES} WHERE sentence_no = 0) c USING (rid))")
FIRST_SENTENCE_SENTIMENT = f"SELECT index, review_id, review, predicted_sentiment FROM {_FIRST}"
SENTIMENT_BY_APP = (
    f"SELECT app_id, count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive, "
    f"count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative, "
    f"count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS neutral, "
    f"count(*) FILTER (WHERE predicted_sentiment IS NULL) AS unlabelled FROM {_FIRST} GROUP BY 1")
_AGREE = (f"(predicted_sentiment = 'positive' AND {_bool('recommended')}) OR "
          f"(predicted_sentiment = 'negative' AND NOT {_bool('recommended')})")
_DISAGREE = (f"(predicted_sentiment = 'positive' AND NOT {_bool('recommended')}) OR "
             f"(predicted_sentiment = 'negative' AND {_bool('recommended')})")
SENTIMENT_RECOMMENDATION_AGREEMENT = (
    f"SELECT app_id, agree, disagree, n - agree - disagree AS undecided, "
    f"agree / nullif(agree + disagree, 0) * 100 AS agreement_pct FROM (SELECT app_id, "
    f"count(*) FILTER (WHERE {_AGREE}) AS agree, count(*) FILTER (WHERE {_DISAGREE}) AS disagree,"
    f" count(*) AS n FROM {_FIRST} GROUP BY 1)")
SENTIMENT_BY_LANGUAGE = (
    f"SELECT language, predicted_sentiment AS label, count(*) AS reviews FROM {_FIRST} "
    f"GROUP BY 1, 2")
REVIEW_OVERALL_SENTIMENT = (
    f"SELECT index, review_id, total_score, CAST(coalesce(n, 0) AS INTEGER) AS n_sentences, "
    f"CASE WHEN total_score > 0 THEN 'positive' WHEN total_score < 0 THEN 'negative' "
    f"WHEN total_score = 0 THEN 'neutral' END AS overall_sentiment FROM {_CORE_IDS} r LEFT JOIN "
    f"(SELECT rid, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS n FROM {_SCORES} "
    f"GROUP BY rid) USING (rid)")
TOP_TERMS_BY_APP = (
    f"SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, token) "
    f"AS INTEGER) AS rank, token, count(*) AS occurrences FROM {TOKENS} GROUP BY app_id, token "
    f"QUALIFY rank <= 10")
NEGATED_TERMS_COUNT = (
    f"SELECT term, count(*) AS occurrences FROM {_TERMS} WHERE term LIKE 'not\\_%' ESCAPE '\\' "
    f"GROUP BY term")
TFIDF_FEATURES = (
    f"WITH tf AS (SELECT rid, index, review_id, token AS term, count(*) AS tf FROM {TOKENS} "
    f"GROUP BY ALL), n AS (SELECT count(*) AS n FROM {CORE_ROWS}), "
    f"df AS (SELECT term, count(*) AS df FROM tf GROUP BY term) "
    f"SELECT index, review_id, term, tf, ln((n.n + 1) / (df.df + 1)) AS idf, "
    f"tf * ln((n.n + 1) / (df.df + 1)) AS tfidf FROM tf JOIN df USING (term), n")

# -- learned model -----------------------------------------------------------
_FIRST_TERMS = (
    f"(SELECT rid, token_no, CASE WHEN lag(token) OVER (PARTITION BY rid ORDER BY token_no) "
    f"IN ('not', 'no', 'never') THEN 'not_' || token ELSE token END AS term FROM {TOKENS} "
    f"WHERE sentence_no = 0)")
_TRAIN = f"(SELECT * FROM {_CORE_IDS} WHERE {_int('review_id')} % 5 <> 0)"
_HELD = f"(SELECT * FROM {_CORE_IDS} WHERE {_int('review_id')} % 5 = 0)"
_COUNTS_NB = (
    f"(SELECT term, count(*) FILTER (WHERE coalesce({_bool('recommended')}, FALSE)) AS p, "
    f"count(*) FILTER (WHERE NOT coalesce({_bool('recommended')}, FALSE)) AS n "
    f"FROM {_FIRST_TERMS} JOIN {_TRAIN} USING (rid) GROUP BY term)")
NAIVE_BAYES_WEIGHTS = (
    f"WITH c AS {_COUNTS_NB}, t AS (SELECT sum(p) AS tp, sum(n) AS tn, count(*) AS v FROM c) "
    f"SELECT term, CAST(round(1e6 * (ln((p + 1) / (tp + v)) - ln((n + 1) / (tn + v)))) AS BIGINT) "
    f"AS weight FROM c, t UNION ALL SELECT NULL, CAST(round(1e6 * ln("
    f"count(*) FILTER (WHERE coalesce({_bool('recommended')}, FALSE)) / "
    f"count(*) FILTER (WHERE NOT coalesce({_bool('recommended')}, FALSE)))) AS BIGINT) FROM {_TRAIN}")
_LEARNED = (
    f"(WITH w AS ({NAIVE_BAYES_WEIGHTS}), s AS (SELECT rid, sum(coalesce(w.weight, 0)) AS s "
    f"FROM {_FIRST_TERMS} f LEFT JOIN w ON w.term = f.term GROUP BY rid), "
    f"b AS (SELECT weight AS bias FROM w WHERE term IS NULL), "
    f"sc AS (SELECT h.*, CAST(s.s + b.bias AS BIGINT) AS score FROM {_HELD} h "
    f"LEFT JOIN s USING (rid), b) "
    f"SELECT *, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' "
    f"WHEN score = 0 THEN 'neutral' END AS predicted FROM sc)")
LEARNED_SENTIMENT_LABELS = f"SELECT index, review_id, recommended, score, predicted FROM {_LEARNED}"
_TRUTH = f"CASE WHEN coalesce({_bool('recommended')}, FALSE) THEN 'positive' ELSE 'negative' END"
HELD_OUT_ACCURACY_BY_APP = (
    f"SELECT app_id, count(*) AS rows, count(*) FILTER (WHERE predicted = {_TRUTH}) AS correct, "
    f"correct / count(*) * 100 AS accuracy_pct FROM {_LEARNED} GROUP BY app_id")
_PAIRS = f"(SELECT {_TRUTH} AS t, coalesce(predicted, 'neutral') AS p FROM {_LEARNED})"


def _class_stats(c: str) -> str:
    prec = (f"coalesce(count(*) FILTER (WHERE t = '{c}' AND p = '{c}') / "
            f"nullif(count(*) FILTER (WHERE p = '{c}'), 0), 0)")
    rec = (f"coalesce(count(*) FILTER (WHERE t = '{c}' AND p = '{c}') / "
           f"nullif(count(*) FILTER (WHERE t = '{c}'), 0), 0)")
    share = f"count(*) FILTER (WHERE t = '{c}') / count(*)"
    f1 = f"CASE WHEN {prec} + {rec} > 0 THEN 2 * {prec} * {rec} / ({prec} + {rec}) ELSE 0 END"
    return prec, rec, f1, share


def _weighted(i: int) -> str:
    parts = []
    for c in ("positive", "negative"):
        stats = _class_stats(c)
        parts.append(f"({stats[i]}) * ({stats[3]})")
    return " + ".join(parts)


CLASSIFIER_EVALUATION = (
    f"SELECT count(*) AS rows, count(*) FILTER (WHERE t = p) / count(*) AS accuracy, "
    f"{_weighted(0)} AS weighted_precision, {_weighted(1)} AS weighted_recall, "
    f"{_weighted(2)} AS weighted_f1 FROM {_PAIRS}")
LEXICON_VS_LEARNED_AGREEMENT = (
    f"SELECT f.predicted_sentiment AS lexicon_label, l.predicted AS learned_label, "
    f"count(*) AS reviews FROM {_LEARNED} l JOIN {_FIRST} f USING (rid) GROUP BY 1, 2")

# -- stored tables -----------------------------------------------------------
_FULL_TABLE_COLS = ["app_id"] + [n for n in FIELD_NAMES if n != "app_id"] + [
    "recommended_count", "not_recommended_count", "percentage_liked"]
_FULL_SELECT = ", ".join(f'r."{c}"' if c in FIELD_NAMES else f'a."{c}"' for c in _FULL_TABLE_COLS)
FULL_APPROVAL_TABLE = (
    f"SELECT {_FULL_SELECT} FROM {FULL_ROWS} r LEFT JOIN ({APPROVAL_BY_APP_FULL}) a USING (app_id)")
_LATER_TABLE = (
    f"(SELECT DISTINCT {_FULL_SELECT} FROM {FULL_LATER_ROWS} r LEFT JOIN "
    f"({_approval(FULL_LATER_ROWS, 'app_id')}) a USING (app_id))")
_TCOLS = ", ".join(f'"{c}"' for c in _FULL_TABLE_COLS)
_SCOLS = ", ".join(f's."{c}"' for c in _FULL_TABLE_COLS)
_KEEP = ", ".join(f't."{c}"' for c in _FULL_TABLE_COLS)
UPSERT_UPDATE_ONLY = (
    f"WITH t AS ({FULL_APPROVAL_TABLE}), s AS {_LATER_TABLE} "
    f"SELECT {_SCOLS} FROM t JOIN s ON t.index = s.index UNION ALL "
    f"SELECT {_KEEP} FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.index = t.index)")
UPSERT_INSERT_ONLY = (
    f"WITH t AS ({FULL_APPROVAL_TABLE}), s AS {_LATER_TABLE} "
    f"SELECT {_TCOLS} FROM t UNION ALL SELECT {_TCOLS} FROM s "
    f"WHERE index IS NULL OR NOT EXISTS (SELECT 1 FROM t WHERE t.index = s.index)")
FULL_APPROVAL_TABLE_UPDATE = (
    f"WITH t AS ({FULL_APPROVAL_TABLE}), s AS {_LATER_TABLE} "
    f"SELECT {_SCOLS} FROM t JOIN s ON t.index = s.index UNION ALL "
    f"SELECT {_KEEP} FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.index = t.index) UNION ALL "
    f"SELECT {_TCOLS} FROM s WHERE index IS NULL OR NOT EXISTS "
    f"(SELECT 1 FROM t WHERE t.index = s.index)")


def _app_counts(rows: str, suffix: str) -> str:
    return (f"(SELECT app_id, count(*) FILTER (WHERE {_bool('recommended')}) + count(*) FILTER "
            f"(WHERE NOT {_bool('recommended')}) AS reviews_{suffix}, count(*) FILTER (WHERE "
            f"{_bool('recommended')}) / nullif(count(*) FILTER (WHERE {_bool('recommended')}) + "
            f"count(*) FILTER (WHERE NOT {_bool('recommended')}), 0) * 100 AS pct_{suffix} "
            f"FROM ({rows}) GROUP BY app_id)")


APPROVAL_CHANGE_AFTER_UPDATE = (
    f"SELECT app_id, coalesce(reviews_before, 0) AS reviews_before, pct_before, "
    f"coalesce(reviews_after, 0) AS reviews_after, pct_after FROM "
    f"{_app_counts(FULL_APPROVAL_TABLE, 'before')} FULL OUTER JOIN "
    f"{_app_counts(FULL_APPROVAL_TABLE_UPDATE, 'after')} USING (app_id)")

APPROVAL_BY_EARLY_ACCESS = _approval(
    FULL_ROWS, f"app_id, {_bool('written_during_early_access')} AS written_during_early_access")
LANGUAGE_SHARE_BY_APP = (
    f"SELECT app_id, language, count(*) AS reviews, count(*) / sum(count(*)) OVER "
    f"(PARTITION BY app_id) * 100 AS share_pct FROM {CORE_ROWS} GROUP BY app_id, language")
REJECTED_LINES_BY_CAUSE = (
    f"SELECT first_bad_position, n_fields, count(*) AS lines FROM ({REJECTED_LINES_REPORT}) "
    f"GROUP BY ALL")
_FULL_IDS = f"(SELECT row_number() OVER () AS rid, * FROM {FULL_ROWS})"
_FULL_SENTS = (
    f"(SELECT rid, unnest(sl) AS sentence, CAST(generate_subscripts(sl, 1) - 1 AS INTEGER) "
    f"AS sentence_no FROM (SELECT *, {_SENTS} AS sl FROM {_FULL_IDS}))")
_FULL_TOKENS = (
    f"(SELECT rid, sentence_no, unnest(tl) AS token, CAST(generate_subscripts(tl, 1) - 1 AS "
    f"INTEGER) AS token_no FROM (SELECT *, {_TOKS} AS tl FROM {_FULL_SENTS} WHERE sentence_no = 0))")
_FULL_FIXES = _FIXES.replace(TOKENS, _FULL_TOKENS)
_FULL_TERMS = (
    f"(SELECT *, CASE WHEN lag(ctok) OVER (PARTITION BY rid ORDER BY token_no) "
    f"IN ('not', 'no', 'never') THEN 'not_' || ctok ELSE ctok END AS term FROM "
    f"(SELECT t.*, coalesce(f.corrected, t.token) AS ctok FROM {_FULL_TOKENS} t "
    f"LEFT JOIN {_FULL_FIXES} f USING (token)))")
_FULL_FIRST = (
    f"(SELECT r.*, {_LABEL} AS predicted_sentiment FROM {_FULL_IDS} r LEFT JOIN "
    f"(SELECT rid, sum(coalesce(l.weight, 0)) AS score FROM {_FULL_TERMS} x LEFT JOIN {_LEXICON} l "
    f"USING (term) GROUP BY rid) c USING (rid))")
SENTIMENT_SHARE_BY_MONTH = (
    f"SELECT app_id, {_MONTH} AS month, count(*) AS reviews, count(*) FILTER (WHERE "
    f"predicted_sentiment = 'positive') AS positive, count(*) FILTER (WHERE predicted_sentiment "
    f"= 'negative') AS negative, positive / count(*) * 100 AS positive_pct FROM {_FULL_FIRST} "
    f"GROUP BY 1, 2")

_FULL_CHECKS = " AND ".join(_check(f"f[{p + 1}]", k) for p, k in FULL.checks.items())
REALIGNED_REVIEW_TABLE = (
    f"WITH s AS (SELECT string_split(value, ',') AS f FROM review_lines), "
    f"t AS (SELECT CASE WHEN len(f) > 23 AND f[len(f)] = '' THEN f[1:len(f) - 1] ELSE f END AS f FROM s), "
    f"p AS (SELECT f, list_min(list_filter(range(4, len(f) - 18), lambda i: {_int('f[i]')} IS NOT NULL "
    f"AND regexp_full_match(f[i + 1], '[a-z]+'))) AS i FROM t), "
    f"r AS (SELECT len(f) > 23 AS realigned, CASE WHEN len(f) = 23 THEN f WHEN len(f) > 23 AND i IS NOT NULL THEN "
    f"list_concat([f[1], f[2], array_to_string(f[3:i - 1], ','), f[i], f[i + 1], array_to_string(f[i + 2:len(f) - 17], ',')], "
    f"f[len(f) - 16:len(f)]) END AS f FROM p) SELECT "
    + ", ".join(f'f[{i + 1}] AS "{n}"' for i, n in enumerate(FIELD_NAMES)) + f", realigned FROM r WHERE {_FULL_CHECKS}")
_REALIGNED_LATER = REALIGNED_REVIEW_TABLE.replace("FROM review_lines", "FROM review_update_lines")
CLEAN_REVIEW_TABLE = (
    f"SELECT {', '.join(_typed(n) for n in FIELD_NAMES)}, realigned FROM (SELECT *, 1 AS dump FROM ({REALIGNED_REVIEW_TABLE}) "
    f"UNION ALL SELECT *, 2 FROM ({_REALIGNED_LATER})) QUALIFY row_number() OVER (PARTITION BY {_int('review_id')} "
    f"ORDER BY {_int('timestamp_updated')} DESC, dump DESC, {_ALL}) = 1")


def _drift() -> str:
    """One statement a column, each over all its values in both dumps."""
    split = ", ".join(f'f[{i + 1}] AS "{n}"' for i, n in enumerate(FIELD_NAMES))
    sides = [f"{side} AS MATERIALIZED (SELECT {', '.join(_typed(n) for n in FIELD_NAMES)} FROM (SELECT {split} FROM "
             f"(SELECT string_split(value, ',') AS f FROM {table}) WHERE len(f) = 23))"
             for side, table in (("base", "review_lines"), ("later", "review_update_lines"))]
    reports = []
    for n in FIELD_NAMES:
        if n in ("index", "review_id", "review", "authorSteamid"):
            continue
        value = f"""nullif("{n}", 'nan'::DOUBLE)""" if n in _DOUBLES else f'"{n}"'
        shares = (f"SELECT x, sum(b) AS b, sum(l) AS l FROM (SELECT {value} AS x, 1 / (SELECT count({value}) FROM base) AS b, 0 AS l FROM base "
                  f"UNION ALL SELECT {value}, 0, 1 / (SELECT count({value}) FROM later) FROM later) WHERE x IS NOT NULL GROUP BY x")
        if n in ("app_id", "app_name", "language", "recommended", "steam_purchase", "received_for_free", "written_during_early_access"):
            distance = f"SELECT sum(abs(b - l)) / 2 FROM ({shares})"
        else:
            distance = f"SELECT max(abs(d)) FROM (SELECT sum(b - l) OVER (ORDER BY x) AS d FROM ({shares}))"
        missing = ", ".join(f"(SELECT 1 - count({value}) / count(*) FROM {side})" for side in ("base", "later"))
        some = " AND ".join(f"(SELECT count({value}) FROM {side}) > 0" for side in ("base", "later"))
        reports.append(f"SELECT '{n}' AS column_name, {missing}, CASE WHEN {some} THEN round(({distance}), 12) END AS distance")
    return f"WITH {', '.join(sides)} {' UNION ALL '.join(reports)}"


DUMP_DRIFT_REPORT = _drift()
REFRESHED_APPROVAL_TABLE = (
    f"WITH m AS ({FULL_APPROVAL_TABLE_UPDATE}) SELECT {_FULL_SELECT} FROM m r LEFT JOIN "
    f"({_approval('m', 'app_id')}) a USING (app_id)")
_UPDATED = _int("timestamp_updated", "BIGINT")
REVIEW_HISTORY_TABLE = (
    f"SELECT * EXCLUDE (dump), CAST(row_number() OVER w AS INTEGER) AS version, {_UPDATED} AS valid_from, "
    f"lead({_UPDATED}) OVER w AS valid_to, lead({_UPDATED}) OVER w IS NULL AS is_current FROM ("
    f"SELECT * FROM (SELECT *, 1 AS dump FROM {FULL_ROWS} UNION ALL SELECT *, 2 FROM {FULL_LATER_ROWS}) "
    f"QUALIFY row_number() OVER (PARTITION BY review_id, {_UPDATED} ORDER BY dump DESC, concat_ws(',', {_ALL})) = 1) "
    f"WINDOW w AS (PARTITION BY review_id ORDER BY {_UPDATED})")
WORST_REVIEW_WEEK_BY_APP = (
    f"WITH r AS (SELECT app_id, {_DAY} AS day, NOT {_bool('recommended')} AS bad FROM (SELECT DISTINCT * FROM {FULL_ROWS})), "
    f"u AS (SELECT app_id, count(*) FILTER (WHERE bad) * 7 / greatest(max(day) - min(day) + 1, 7) AS usual_negative "
    f"FROM r GROUP BY app_id) SELECT s.app_id, s.day AS week_start, count(*) FILTER (WHERE bad) AS negative_reviews, "
    f"count(*) AS reviews, any_value(usual_negative) AS usual_negative "
    f"FROM (SELECT DISTINCT app_id, day FROM r WHERE bad) s JOIN r ON r.app_id = s.app_id AND r.day - s.day BETWEEN 0 AND 6 "
    f"JOIN u ON u.app_id = s.app_id GROUP BY s.app_id, s.day "
    f"QUALIFY row_number() OVER (PARTITION BY s.app_id ORDER BY negative_reviews DESC, s.day) = 1")
AUTHOR_APPROVAL_BIAS = (
    f"SELECT *, round(approval_pct - expected_pct, 6) AS bias FROM (SELECT authorSteamid, count(*) AS reviews, "
    f"count(*) FILTER (WHERE liked) / count(*) * 100 AS approval_pct, avg(percentage_liked) AS expected_pct "
    f"FROM (SELECT DISTINCT authorSteamid, review_id, app_id, {_bool('recommended')} AS liked FROM {FULL_ROWS}) "
    f"JOIN ({APPROVAL_BY_APP_FULL}) USING (app_id) GROUP BY authorSteamid HAVING count(*) >= 10)")
GAMES_LIKED_TOGETHER = (
    f"WITH l AS (SELECT DISTINCT authorSteamid AS account, {_int('app_id')} AS app FROM {FULL_ROWS} WHERE {_bool('recommended')}), "
    f"n AS (SELECT app, count(*) AS n FROM l GROUP BY app), s AS (SELECT a.app AS a, b.app AS b, count(*) AS shared "
    f"FROM l a JOIN l b ON a.account = b.account AND a.app <> b.app GROUP BY ALL) "
    f"SELECT a AS app_id, CAST(row_number() OVER (PARTITION BY a ORDER BY shared / (x.n + y.n - shared) DESC, shared DESC, b) "
    f"AS INTEGER) AS rank, b AS other_app_id, shared, shared / (x.n + y.n - shared) AS similarity "
    f"FROM s JOIN n x ON x.app = a JOIN n y ON y.app = b QUALIFY rank <= 10")
GAME_SUGGESTIONS = (
    f"WITH v AS (SELECT authorSteamid, {_int('app_id')} AS app, bool_or({_bool('recommended')}) AS liked FROM {FULL_ROWS} GROUP BY ALL), "
    f"l AS (SELECT authorSteamid, app FROM v WHERE liked), n AS (SELECT app, count(*) AS n FROM l GROUP BY app), "
    f"s AS (SELECT a.app AS a, b.app AS b, count(*) AS shared FROM l a JOIN l b ON a.authorSteamid = b.authorSteamid AND a.app <> b.app GROUP BY ALL), "
    f"m AS (SELECT a, b, shared / (x.n + y.n - shared) AS similarity FROM s JOIN n x ON x.app = a JOIN n y ON y.app = b), "
    f"c AS (SELECT authorSteamid, b AS app, round(sum(similarity), 9) AS score FROM l JOIN m ON a = app GROUP BY ALL) "
    f"SELECT authorSteamid, CAST(row_number() OVER (PARTITION BY authorSteamid ORDER BY score DESC, app) AS INTEGER) AS rank, "
    f"app AS app_id, score FROM c ANTI JOIN v USING (authorSteamid, app) QUALIFY rank <= 10")
_FIRST_LATER = _FIRST.replace("FROM review_lines", "FROM review_update_lines")
_CORE_COLUMNS = ", ".join(f'"{c}"' for c in CORE.columns)
SENTIMENT_CHANGE_AFTER_UPDATE = (
    f"WITH t AS (SELECT * FROM {_FIRST}), s AS (SELECT DISTINCT {_CORE_COLUMNS}, predicted_sentiment FROM {_FIRST_LATER}), "
    f"m AS (SELECT s.app_id, s.predicted_sentiment FROM t JOIN s USING (index) UNION ALL "
    f"SELECT app_id, predicted_sentiment FROM t ANTI JOIN s USING (index) UNION ALL "
    f"SELECT app_id, predicted_sentiment FROM s ANTI JOIN t USING (index)), "
    + ", ".join(f"{side} AS (SELECT app_id, count(predicted_sentiment) AS n, count(*) FILTER (WHERE predicted_sentiment = "
                f"'positive') / nullif(n, 0) * 100 AS pct FROM {rows} GROUP BY app_id)" for side, rows in (("b", "t"), ("a", "m")))
    + " SELECT app_id, coalesce(b.n, 0), b.pct, coalesce(a.n, 0), a.pct FROM b FULL JOIN a USING (app_id)")

CLASSIFIER_RANKING_QUALITY = (
    f"WITH r AS (SELECT score, {_TRUTH} AS truth FROM {_LEARNED} WHERE score IS NOT NULL), "
    "p AS (SELECT score FROM r WHERE truth = 'positive'), n AS (SELECT score FROM r WHERE truth = 'negative') "
    "SELECT (SELECT count(*) FROM p), (SELECT count(*) FROM n), "
    "(SELECT avg(CASE WHEN p.score > n.score THEN 1 WHEN p.score = n.score THEN 0.5 ELSE 0 END) FROM p, n)")


def _association(total: str, **cells: str) -> str:
    """Twice the sum of count * ln(count / expected); each cell is 'count, row total, column total'."""
    parts = []
    for cell in cells.values():
        n, row, column = cell.split(", ")
        parts.append(f"CASE WHEN {n} > 0 THEN {n} * ln({n} / (({row})::DOUBLE * ({column}) / {total})) ELSE 0 END")
    return f"2 * ({' + '.join(parts)})"


COMMON_PHRASES = (
    f"WITH p AS (SELECT token AS a, lead(token) OVER (PARTITION BY rid, sentence_no ORDER BY token_no) AS b FROM {TOKENS}), "
    "k AS (SELECT a, b, count(*) AS k FROM p WHERE b IS NOT NULL GROUP BY ALL), "
    "t AS (SELECT *, sum(k) OVER (PARTITION BY a) AS r, sum(k) OVER (PARTITION BY b) AS c, sum(k) OVER () AS n FROM k) "
    "SELECT a, b, k, " + _association("n", both="k, r, c", one="(r-k), r, n-c", two="(c-k), n-r, c", none="(n-r-c+k), n-r, n-c")
    + " AS strength FROM t WHERE k >= 5 AND k * n > r * c AND strength >= 10.83")
PRAISE_AND_COMPLAINTS_BY_APP = (
    f"WITH d AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM {CORE_ROWS})), "
    f"v AS (SELECT id, app_id, {_bool('recommended')} AS side, unnest(list_distinct(regexp_extract_all(lower(review), '{_WORD}+'))) AS word FROM d), "
    f"g AS (SELECT app_id, {_bool('recommended')} AS side, count(*) AS n FROM d GROUP BY ALL), "
    "s AS (SELECT x.app_id, x.side, x.n AS own, y.n AS other FROM g x JOIN g y ON x.app_id = y.app_id AND x.side <> y.side), "
    "w AS (SELECT app_id, side, word, count(*) AS a FROM v GROUP BY ALL), "
    "t AS (SELECT s.*, w.word, w.a, coalesce(o.a, 0) AS c FROM w JOIN s USING (app_id, side) LEFT JOIN w o "
    "ON o.app_id = w.app_id AND o.word = w.word AND o.side <> w.side), "
    "r AS (SELECT *, round(" + _association(
        "(own+other)", a="a, own, a+c", b="(own-a), own, own+other-a-c", c="c, other, a+c", d="(other-c), other, own+other-a-c")
    + ", 6) AS strength FROM t WHERE a >= 3 AND a * other > c * own) "
    "SELECT app_id, side, CAST(row_number() OVER (PARTITION BY app_id, side ORDER BY strength DESC, word) AS INTEGER) AS rank, word, a, strength "
    "FROM r QUALIFY rank <= 10")

EXPECTED_SQL = {
    "dump_drift_report": DUMP_DRIFT_REPORT,
    "game_suggestions": GAME_SUGGESTIONS,
    "classifier_ranking_quality": CLASSIFIER_RANKING_QUALITY,
    "common_phrases": COMMON_PHRASES,
    "praise_and_complaints_by_app": PRAISE_AND_COMPLAINTS_BY_APP,
    "realigned_review_table": REALIGNED_REVIEW_TABLE,
    "worst_review_week_by_app": WORST_REVIEW_WEEK_BY_APP,
    "author_approval_bias": AUTHOR_APPROVAL_BIAS,
    "approval_when_written": APPROVAL_WHEN_WRITTEN,
    "adjusted_approval_by_app": ADJUSTED_APPROVAL_BY_APP,
    "streaming_review_bursts": STREAMING_REVIEW_BURSTS,
    "games_liked_together": GAMES_LIKED_TOGETHER,
    "approval_by_early_access": APPROVAL_BY_EARLY_ACCESS,
    "language_share_by_app": LANGUAGE_SHARE_BY_APP,
    "rejected_lines_by_cause": REJECTED_LINES_BY_CAUSE,
    "sentiment_share_by_month": SENTIMENT_SHARE_BY_MONTH,
    "vote_counts_by_app": VOTE_COUNTS_BY_APP,
    "approval_by_app": APPROVAL_BY_APP,
    "approval_by_app_full": APPROVAL_BY_APP_FULL,
    "recommended_values_by_app": RECOMMENDED_VALUES_BY_APP,
    "reviews_with_approval": REVIEWS_WITH_APPROVAL,
    "approval_by_app_language": APPROVAL_BY_APP_LANGUAGE,
    "approval_by_purchase_source": APPROVAL_BY_PURCHASE_SOURCE,
    "approval_by_month": APPROVAL_BY_MONTH,
    "top_apps_by_approval": TOP_APPS_BY_APPROVAL,
    "split_line_fields": SPLIT_LINE_FIELDS,
    "field_count_histogram": FIELD_COUNT_HISTOGRAM,
    "parse_full_profile": PARSE_FULL_PROFILE,
    "parse_core_profile": PARSE_CORE_PROFILE,
    "parse_text_profile": PARSE_TEXT_PROFILE,
    "rejected_lines_report": REJECTED_LINES_REPORT,
    "parse_profile_summary": PARSE_PROFILE_SUMMARY,
    "typed_reviews": TYPED_REVIEWS,
    "complete_typed_reviews": COMPLETE_TYPED_REVIEWS,
    "preview_first_rows": PREVIEW_FIRST_ROWS,
    "review_volume_by_day": REVIEW_VOLUME_BY_DAY,
    "most_helpful_reviews_per_app": MOST_HELPFUL_REVIEWS_PER_APP,
    "author_review_summary": AUTHOR_REVIEW_SUMMARY,
    "playtime_by_recommendation": PLAYTIME_BY_RECOMMENDATION,
    "edited_reviews": EDITED_REVIEWS,
    "duplicate_lines_report": DUPLICATE_LINES_REPORT,
    "repeated_review_ids": REPEATED_REVIEW_IDS,
    "app_name_variants": APP_NAME_VARIANTS,
    "review_length_by_app": REVIEW_LENGTH_BY_APP,
    "dump_changes": DUMP_CHANGES,
    "review_documents": REVIEW_DOCUMENTS,
    "review_sentences": REVIEW_SENTENCES,
    "sentence_tokens": SENTENCE_TOKENS,
    "corpus_dictionary": CORPUS_DICTIONARY,
    "spelling_corrections": SPELLING_CORRECTIONS,
    "sentence_scores": SENTENCE_SCORES,
    "first_sentence_sentiment": FIRST_SENTENCE_SENTIMENT,
    "sentiment_by_app": SENTIMENT_BY_APP,
    "sentiment_recommendation_agreement": SENTIMENT_RECOMMENDATION_AGREEMENT,
    "sentiment_by_language": SENTIMENT_BY_LANGUAGE,
    "review_overall_sentiment": REVIEW_OVERALL_SENTIMENT,
    "top_terms_by_app": TOP_TERMS_BY_APP,
    "negated_terms_count": NEGATED_TERMS_COUNT,
    "tfidf_features": TFIDF_FEATURES,
    "naive_bayes_weights": NAIVE_BAYES_WEIGHTS,
    "learned_sentiment_labels": LEARNED_SENTIMENT_LABELS,
    "held_out_accuracy_by_app": HELD_OUT_ACCURACY_BY_APP,
    "classifier_evaluation": CLASSIFIER_EVALUATION,
    "lexicon_vs_learned_agreement": LEXICON_VS_LEARNED_AGREEMENT,
}
