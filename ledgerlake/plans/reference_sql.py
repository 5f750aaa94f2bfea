"""Reference SQL (DuckDB dialect) stating what the queries with a fixed answer return.

Each text runs over the tables registered as views under their own names and is
written independently of the Spark plans: windows where Spark aggregates,
correlated lookups where Spark uses running windows. The tests compare every
query with its text. Queries whose answer is approximate, carries generated ids
or times, or is learned are not stated here.
"""

from __future__ import annotations

from ledgerlake.constants import (
    HOMOGLYPHS_FROM,
    HOMOGLYPHS_TO,
    NON_WHITE_SPACE_CLASS,
    WHITE_SPACE_CLASS,
)

_CELLS = ["amount", "date", "description", "installments", "category", "bank", "doc_type", "owner", "extraction_date", "payment_date"]
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT = r"^[+-]?0*[0-9]{1,17}$"
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"
_UNCASED = r"[^\p{Lu}\p{Ll}\p{Lt}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def cell(x: str) -> str:
    return f"coalesce({strip(x)}, '')"


def fold(x: str) -> str:
    return f"translate({x}, '{HOMOGLYPHS_FROM}', '{HOMOGLYPHS_TO}')"


def title(x: str) -> str:
    runs = f"regexp_extract_all({x}, '({_CASED}+|{_UNCASED}+)', 1)"
    return f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || lower(r[2:])), '')"


def first_word(x: str) -> str:
    return f"regexp_extract({x}, '^{WHITE_SPACE_CLASS}*({NON_WHITE_SPACE_CLASS}+)', 1)"


def amount_text(x: str) -> str:
    return strip(f"replace(replace(replace({strip(x)}, ',', '.'), ' ', ''), 'R$', '')")


def amount(x: str) -> str:
    t = amount_text(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


def doc_type(x: str) -> str:
    return f"(CASE lower({x}) WHEN 'bank statement' THEN 'conta corrente' WHEN 'credit card statement' THEN 'cartão de crédito' ELSE {x} END)"


def day_first(x: str) -> str:
    return f"regexp_replace({x}, '^([^-]{{4}})-([^-]*)-([^-]*)$', '\\3-\\2-\\1')"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_INT}') THEN TRY_CAST({x} AS BIGINT) END)"


def month_index(date: str) -> str:
    """year * 12 + month - 1 of a purchase date text."""
    p = f"string_split({date}, '-')"
    year = _int(f"(CASE WHEN length({p}[1]) = 4 THEN {p}[1] ELSE {p}[3] END)")
    month = _int(f"{p}[2]")
    return f"({year} * 12 + {month} - 1)"


def offset(inst: str, dtype: str) -> str:
    p = f"string_split({inst}, '/')"
    k = _int(f"{p}[1]")
    return f"(CASE WHEN {dtype} = 'cartão de crédito' AND len({p}) = 2 AND {k} IS NOT NULL THEN {k} - 1 ELSE 0 END)"


def period(t: str) -> str:
    m = f"((({t}) % 12 + 12) % 12)"
    return f"(CASE WHEN ({t}) IS NOT NULL THEN lpad(CAST({m} + 1 AS VARCHAR), 2, '0') || '-' || CAST((({t}) - {m}) // 12 AS VARCHAR) END)"


def settle(date: str, inst: str, dtype: str) -> str:
    return period(f"{month_index(date)} + {offset(inst, dtype)}")


def period_index(p: str) -> str:
    """year * 12 + month of an 'MM-YYYY' text."""
    return f"(CASE WHEN regexp_full_match({p}, '[0-9]{{2}}-[0-9]{{4}}') THEN CAST(split_part({p}, '-', 2) AS BIGINT) * 12 + CAST(split_part({p}, '-', 1) AS BIGINT) END)"


def period_of(idx: str) -> str:
    return period(f"({idx}) - 1")


_SHORT = " OR ".join(f"{c} IS NULL" for c in _CELLS)
_RECON = f"(description IS NOT NULL AND strpos(upper({fold(cell('description'))}), 'RECONCILIATION_DIFFERENCE') > 0)"

# Landed lines with their outcome, and the accepted lines cleaned.
LINES = f"""
lines AS (
  SELECT *,
    CASE WHEN {_SHORT} THEN 'short_row'
         WHEN {_RECON} THEN 'reconciliation'
         WHEN {amount('amount')} IS NULL THEN 'bad_amount'
         ELSE 'accepted' END AS outcome
  FROM statement_rows
),
normalized AS (
  SELECT source_path, row_no,
    {amount('amount')} AS value,
    {cell('date')} AS date,
    {fold(cell('description'))} AS description,
    {cell('installments')} AS installment,
    {title(cell('bank'))} AS bank,
    {doc_type(cell('doc_type'))} AS doc_type,
    {title(first_word(cell('owner')))} AS owner,
    {day_first(cell('extraction_date'))} AS extraction_date,
    nullif({day_first(cell('payment_date'))}, '') AS payment_date,
    {settle(cell('date'), cell('installments'), doc_type(cell('doc_type')))} AS settlement_period,
    {cell('category')} AS category,
    CAST(NULL AS VARCHAR) AS subcategory,
    'pending' AS classification_review_status,
    regexp_extract(source_path, '[^/]*$', 0) AS source_file,
    arrived_at
  FROM lines WHERE outcome = 'accepted'
)"""

_NORM_COLS = (
    "source_path, row_no, value, date, description, installment, bank, doc_type, owner, extraction_date, "
    "payment_date, settlement_period, category, subcategory, classification_review_status, source_file"
)

# First row per key, keys absent from the ledger, and the new rows.
DEDUP = f"""{LINES},
batch AS (SELECT *, value + 0.0 AS kv FROM normalized),
within AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kv, date, description, installment ORDER BY source_path, row_no) AS rn
    FROM batch) WHERE rn = 1
),
ledger_keys AS (SELECT DISTINCT value + 0.0 AS kv, date, description, installment FROM ledger_entries),
against AS (SELECT b.* FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM ledger_keys k WHERE k.kv = b.kv AND k.date = b.date AND k.description = b.description AND k.installment = b.installment)),
fresh AS (SELECT w.* FROM within w WHERE NOT EXISTS (
  SELECT 1 FROM ledger_keys k WHERE k.kv = w.kv AND k.date = w.date AND k.description = w.description AND k.installment = w.installment))"""

# Every (ledger row, matching rule) pair and the winning rule per row.
MATCHES = """
usable AS (SELECT * FROM category_rules WHERE description IS NOT NULL AND description <> ''),
pairs AS (
  SELECT l.txn_id, u.rule_id, u.description AS pattern, u.manual_category, u.manual_subcategory,
         length(u.description) AS plen
  FROM ledger_entries l JOIN usable u ON contains(lower(l.description), lower(u.description))
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY plen DESC, rule_id) AS rn FROM pairs) WHERE rn = 1
)"""

TRIM_FIELDS_SQL = "SELECT source_path, row_no, " + ", ".join(f"{cell(c)} AS {c}" for c in _CELLS) + " FROM statement_rows"
FOLD_HOMOGLYPHS_SQL = f"SELECT source_path, row_no, {fold(cell('description'))} AS description FROM statement_rows"
PARSE_AMOUNTS_SQL = f"SELECT source_path, row_no, amount, {amount('amount')} AS value FROM statement_rows"
TITLECASE_BANKS_SQL = f"SELECT source_path, row_no, {title(cell('bank'))} AS bank FROM statement_rows"
MAP_DOC_TYPES_SQL = f"SELECT source_path, row_no, {doc_type(cell('doc_type'))} AS doc_type FROM statement_rows"
EXTRACT_OWNER_NAMES_SQL = f"SELECT source_path, row_no, {title(first_word(cell('owner')))} AS owner FROM statement_rows"
REFORMAT_DATES_SQL = (
    f"SELECT source_path, row_no, {day_first(cell('extraction_date'))} AS extraction_date, "
    f"nullif({day_first(cell('payment_date'))}, '') AS payment_date FROM statement_rows"
)
SETTLEMENT_PERIODS_SQL = (
    f"SELECT source_path, row_no, {settle(cell('date'), cell('installments'), doc_type(cell('doc_type')))} AS settlement_period "
    "FROM statement_rows"
)
TAG_LINEAGE_SQL = "SELECT source_path, row_no, regexp_extract(source_path, '[^/]*$', 0) AS source_file FROM statement_rows"
DROP_RECONCILIATION_ROWS_SQL = f"SELECT * FROM statement_rows WHERE NOT {_RECON}"
REJECT_MALFORMED_ROWS_SQL = (
    f"WITH {LINES.strip()} SELECT source_path, row_no, amount, outcome AS reason FROM lines "
    "WHERE outcome IN ('short_row', 'bad_amount')"
)
REJECTED_ROWS_BY_REASON_SQL = (
    f"WITH {LINES.strip()} SELECT source_path, outcome AS reason, count(*) AS rows, list_sort(list_distinct(list(row_no))) AS lines "
    "FROM lines WHERE outcome IN ('short_row', 'bad_amount') GROUP BY 1, 2"
)
NORMALIZE_STATEMENTS_SQL = f"WITH {LINES.strip()} SELECT {_NORM_COLS} FROM normalized"
DATE_FORMAT_PROFILE_SQL = f"""WITH {LINES.strip()}
SELECT CASE WHEN date = '' THEN 'blank'
            WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'ymd'
            WHEN regexp_full_match(date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'dmy'
            WHEN length(date) - length(replace(date, '-', '')) = 2 THEN 'other_dash'
            ELSE 'other' END AS shape,
       count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS no_period
FROM normalized GROUP BY 1"""
LATE_FILES_REPORT_SQL = f"""WITH {LINES.strip()},
per_file AS (
  SELECT source_path, min(arrived_at) AS arrived_at,
         max(CASE WHEN regexp_full_match(settlement_period, '[0-9]{{2}}-[0-9]+')
                  THEN CAST(split_part(settlement_period, '-', 2) AS BIGINT) * 12 + CAST(split_part(settlement_period, '-', 1) AS BIGINT) END) AS latest
  FROM normalized GROUP BY 1
)
SELECT source_path, arrived_at, {period_of('latest')} AS latest_period,
       CAST(year(arrived_at AT TIME ZONE 'UTC') * 12 + month(arrived_at AT TIME ZONE 'UTC') - latest AS INTEGER) AS lag_months
FROM per_file
WHERE latest IS NOT NULL AND year(arrived_at AT TIME ZONE 'UTC') * 12 + month(arrived_at AT TIME ZONE 'UTC') - latest >= 3"""
DEDUP_WITHIN_BATCH_SQL = f"WITH {DEDUP.strip()} SELECT {_NORM_COLS} FROM within"
DEDUP_AGAINST_LEDGER_SQL = f"WITH {DEDUP.strip()} SELECT {_NORM_COLS} FROM against"
DISCARDED_DUPLICATES_SQL = f"""WITH {DEDUP.strip()},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY kv, date, description, installment ORDER BY source_path, row_no) AS pos,
         first_value(source_path) OVER (PARTITION BY kv, date, description, installment ORDER BY source_path, row_no) AS kp,
         first_value(row_no) OVER (PARTITION BY kv, date, description, installment ORDER BY source_path, row_no) AS kr
  FROM batch
),
flagged AS (
  SELECT n.*, EXISTS (SELECT 1 FROM ledger_keys k WHERE k.kv = n.kv AND k.date = n.date AND k.description = n.description
                                                   AND k.installment = n.installment) AS in_ledger
  FROM numbered n
)
SELECT source_path, row_no, CASE WHEN in_ledger THEN 'ledger' ELSE 'batch' END AS reason,
       CASE WHEN NOT in_ledger THEN kp END AS kept_source_path,
       CASE WHEN NOT in_ledger THEN kr END AS kept_row_no
FROM flagged WHERE pos > 1 OR in_ledger"""
LEDGER_KEY_COLLISIONS_SQL = """
SELECT min(value) AS value, date, description, installment, count(*) AS rows, list_sort(list(txn_id)) AS txn_ids
FROM ledger_entries GROUP BY value + 0.0, date, description, installment HAVING count(*) >= 2"""


def calendar(x: str) -> str:
    ymd = f"regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    dmy = f"regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')"
    y = f"(CASE WHEN {ymd} THEN split_part({x}, '-', 1) ELSE split_part({x}, '-', 3) END)"
    d = f"(CASE WHEN {ymd} THEN split_part({x}, '-', 3) ELSE split_part({x}, '-', 1) END)"
    text = f"{y} || '-' || lpad(split_part({x}, '-', 2), 2, '0') || '-' || lpad({d}, 2, '0')"
    return f"(CASE WHEN {ymd} OR {dmy} THEN TRY_CAST(TRY_STRPTIME({text}, '%Y-%m-%d') AS DATE) END)"


DATE_FORMAT_DUPLICATES_SQL = f"""WITH {DEDUP.strip()}
SELECT a.source_path, a.row_no, l.txn_id, a.date AS batch_date, l.date AS ledger_date
FROM against a JOIN ledger_entries l
  ON a.kv = l.value + 0.0 AND a.description = l.description AND a.installment = l.installment
 AND {calendar('a.date')} = {calendar('l.date')}
WHERE a.date <> l.date AND {calendar('a.date')} IS NOT NULL"""

_FRESH_MATCH = """
usable AS (SELECT * FROM category_rules WHERE description IS NOT NULL AND description <> ''),
fresh_pairs AS (
  SELECT f.source_path, f.row_no, u.rule_id, u.manual_category, u.manual_subcategory,
         row_number() OVER (PARTITION BY f.source_path, f.row_no ORDER BY length(u.description) DESC, u.rule_id) AS rn
  FROM fresh f JOIN usable u ON contains(lower(f.description), lower(u.description))
)"""
NEW_CLASSIFIED_TRANSACTIONS_SQL = f"""WITH {DEDUP.strip()},{_FRESH_MATCH}
SELECT f.source_path, f.row_no, f.value, f.date, f.description, f.installment, f.settlement_period,
       CASE WHEN p.rule_id IS NOT NULL THEN p.manual_category ELSE f.category END AS category,
       CASE WHEN p.rule_id IS NOT NULL AND p.manual_subcategory IS NOT NULL AND p.manual_subcategory <> '' THEN p.manual_subcategory ELSE f.subcategory END AS subcategory,
       p.rule_id, 'reviewed' AS classification_review_status
FROM fresh f LEFT JOIN (SELECT * FROM fresh_pairs WHERE rn = 1) p ON f.source_path = p.source_path AND f.row_no = p.row_no"""
RUN_SUMMARY_SQL = f"""WITH {DEDUP.strip()},
usable AS (SELECT * FROM category_rules WHERE description IS NOT NULL AND description <> ''),
pend AS (SELECT description FROM fresh UNION ALL SELECT description FROM ledger_entries WHERE classification_review_status = 'pending'),
counts AS (
  SELECT (SELECT count(*) FROM normalized) AS total_read,
         (SELECT count(*) FROM fresh) AS total_inserted,
         (SELECT count(*) FROM pend p WHERE EXISTS (SELECT 1 FROM usable u WHERE contains(lower(p.description), lower(u.description)))) AS matched
)
SELECT total_read, total_inserted, total_read - total_inserted AS total_discarded,
       CASE WHEN total_read > 0 THEN matched ELSE 0 END AS total_reclassified, 'success' AS status
FROM counts"""

_LEDGER_COLS = (
    "txn_id, value, date, description, installment, bank, doc_type, owner, extraction_date, payment_date, "
    "settlement_period, category, subcategory, classification_review_status, source_file, ingested_at"
)

PENDING_TRANSACTIONS_SQL = f"SELECT {_LEDGER_COLS} FROM ledger_entries WHERE classification_review_status = 'pending'"
MATCH_LONGEST_RULE_SQL = f"""WITH {MATCHES.strip()}
SELECT l.txn_id, w.rule_id, w.pattern, w.manual_category, w.manual_subcategory
FROM ledger_entries l LEFT JOIN winners w USING (txn_id)"""
RANK_RULES_SQL = """
SELECT rule_id, description, CAST(length(description) AS INTEGER) AS pattern_length,
       CAST(row_number() OVER (ORDER BY length(description) DESC, rule_id) AS INTEGER) AS rank
FROM category_rules WHERE description IS NOT NULL"""
UNMATCHED_TRANSACTIONS_SQL = f"""WITH {MATCHES.strip()}
SELECT l.txn_id, l.description, l.value, l.category, l.source_file
FROM ledger_entries l WHERE l.classification_review_status = 'pending' AND l.txn_id NOT IN (SELECT txn_id FROM winners)"""
RECLASSIFY_PENDING_SQL = f"""WITH {MATCHES.strip()}
SELECT l.txn_id, l.value, l.date, l.description, l.installment, l.bank, l.doc_type, l.owner, l.extraction_date,
       l.payment_date, l.settlement_period,
       CASE WHEN l.classification_review_status = 'pending' AND w.rule_id IS NOT NULL THEN w.manual_category ELSE l.category END AS category,
       CASE WHEN l.classification_review_status = 'pending' AND w.rule_id IS NOT NULL AND coalesce(w.manual_subcategory, '') <> ''
            THEN w.manual_subcategory ELSE l.subcategory END AS subcategory,
       CASE WHEN l.classification_review_status = 'pending' THEN 'reviewed' ELSE l.classification_review_status END AS classification_review_status,
       l.source_file, l.ingested_at
FROM ledger_entries l LEFT JOIN winners w USING (txn_id)"""
RECLASSIFY_ALL_WHATIF_SQL = f"""WITH {MATCHES.strip()},
applied AS (
  SELECT l.txn_id, w.rule_id, l.category AS old_category, l.subcategory AS old_subcategory,
         CASE WHEN w.rule_id IS NOT NULL THEN w.manual_category ELSE l.category END AS new_category,
         CASE WHEN w.rule_id IS NOT NULL AND coalesce(w.manual_subcategory, '') <> '' THEN w.manual_subcategory ELSE l.subcategory END AS new_subcategory
  FROM ledger_entries l LEFT JOIN winners w USING (txn_id)
)
SELECT * FROM applied
WHERE old_category IS DISTINCT FROM new_category OR old_subcategory IS DISTINCT FROM new_subcategory"""
RULE_HIT_COUNTS_SQL = f"""WITH {MATCHES.strip()}
SELECT r.rule_id,
       (SELECT count(*) FROM pairs p WHERE p.rule_id = r.rule_id) AS matches,
       (SELECT count(*) FROM winners w WHERE w.rule_id = r.rule_id) AS wins
FROM category_rules r"""
SHADOWED_RULES_SQL = f"""WITH {MATCHES.strip()},
hits AS (
  SELECT r.rule_id, r.description,
         (SELECT count(*) FROM pairs p WHERE p.rule_id = r.rule_id) AS matches,
         (SELECT count(*) FROM winners w WHERE w.rule_id = r.rule_id) AS wins
  FROM category_rules r
)
SELECT rule_id, description, matches FROM hits WHERE matches > 0 AND wins = 0"""
TOP_UNMATCHED_DESCRIPTIONS_SQL = f"""WITH {MATCHES.strip()},
unmatched AS (
  SELECT l.description, l.value FROM ledger_entries l
  WHERE l.classification_review_status = 'pending' AND l.txn_id NOT IN (SELECT txn_id FROM winners)
),
grouped AS (
  SELECT description, count(*) AS rows, CAST(sum(CAST(value AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total
  FROM unmatched GROUP BY description
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, description) AS INTEGER) AS rank, description, rows, total
FROM grouped ORDER BY rows DESC, description LIMIT 20"""


def _latest_field(f: str) -> str:
    return f"""(SELECT e.{f} FROM ledger_edits e
  WHERE e.txn_id = l.txn_id AND list_contains(e.set_fields, '{f}')
  ORDER BY e.edited_at DESC, e.edit_id DESC LIMIT 1)"""


def _has_field(f: str) -> str:
    return f"EXISTS (SELECT 1 FROM ledger_edits e WHERE e.txn_id = l.txn_id AND list_contains(e.set_fields, '{f}'))"


_EDITABLE = ["category", "subcategory", "classification_review_status", "description", "owner"]


def _edited(col: str) -> str:
    if col in _EDITABLE:
        return f"CASE WHEN {_has_field(col)} THEN {_latest_field(col)} ELSE l.{col} END AS {col}"
    return f"l.{col}"


APPLY_LEDGER_EDITS_SQL = "SELECT " + ", ".join(_edited(c) for c in _LEDGER_COLS.split(", ")) + " FROM ledger_entries l"


def _patched(col: str) -> str:
    if col in _EDITABLE:
        return f"CASE WHEN list_contains(p.set_fields, '{col}') THEN p.{col} ELSE l.{col} END AS {col}"
    return f"l.{col}"


PATCH_TRANSACTIONS_SQL = (
    "WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY edited_at DESC, edit_id DESC) AS rn "
    "FROM ledger_edits) WHERE rn = 1) SELECT "
    + ", ".join(_patched(c) for c in _LEDGER_COLS.split(", "))
    + " FROM ledger_entries l LEFT JOIN latest p ON p.txn_id = l.txn_id"
)
CATEGORY_SPEND_BY_PERIOD_SQL = """
SELECT owner, settlement_period, category, CAST(sum(CAST(value AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total, count(*) AS rows
FROM ledger_entries GROUP BY ALL"""
MONTHLY_CASH_FLOW_SQL = """
SELECT owner, settlement_period,
       CAST(coalesce(sum(CAST(value AS DECIMAL(38,2))) FILTER (WHERE value > 0), 0) AS DECIMAL(38,2)) AS credits,
       CAST(coalesce(sum(CAST(value AS DECIMAL(38,2))) FILTER (WHERE value < 0), 0) AS DECIMAL(38,2)) AS debits,
       CAST(sum(CAST(value AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS net, count(*) AS rows
FROM ledger_entries GROUP BY ALL"""
CARD_BILL_TOTALS_SQL = """
SELECT owner, bank, settlement_period, CAST(sum(CAST(value AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total,
       count(*) AS lines, count(*) FILTER (WHERE value < 0) AS debits
FROM ledger_entries WHERE doc_type = 'cartão de crédito' AND settlement_period IS NOT NULL GROUP BY ALL"""
INSTALLMENT_SCHEDULE_SQL = f"""
WITH src AS (
  SELECT txn_id, value, {month_index(strip('date'))} AS base,
         TRY_CAST(regexp_extract({strip('installment')}, '^([0-9]+)/([0-9]+)$', 1) AS INTEGER) AS k,
         TRY_CAST(regexp_extract({strip('installment')}, '^([0-9]+)/([0-9]+)$', 2) AS INTEGER) AS n
  FROM ledger_entries WHERE doc_type = 'cartão de crédito'
)
SELECT txn_id, CAST(j AS INTEGER) AS installment_no, {period('base + j - 1')} AS settlement_period, value
FROM src, range(k, n + 1) AS t(j)
WHERE k IS NOT NULL AND n IS NOT NULL AND k >= 1 AND k <= n AND base IS NOT NULL"""
DETECT_RECURRING_CHARGES_SQL = f"""
WITH months AS (
  SELECT owner, description, {period_index('settlement_period')} AS m, count(*) AS charges
  FROM ledger_entries WHERE value < 0 AND {period_index('settlement_period')} IS NOT NULL GROUP BY ALL
),
islands AS (
  SELECT *, m - row_number() OVER (PARTITION BY owner, description ORDER BY m) AS isl FROM months
),
runs AS (
  SELECT owner, description, min(m) AS f, max(m) AS l, count(*) AS months, sum(charges) AS charges FROM islands GROUP BY owner, description, isl
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY owner, description ORDER BY months DESC, f) AS rn FROM runs
)
SELECT owner, description, {period_of('f')} AS first_period, {period_of('l')} AS last_period,
       CAST(months AS INTEGER) AS months, CAST(charges AS BIGINT) AS charges
FROM best WHERE rn = 1 AND months >= 3"""
UNUSUAL_CHARGES_SQL = """
WITH debits AS (SELECT txn_id, description, value, abs(value) AS a FROM ledger_entries WHERE value < 0),
ranked AS (
  SELECT description, a, row_number() OVER (PARTITION BY description ORDER BY a) AS pos, count(*) OVER (PARTITION BY description) AS n
  FROM debits
),
typical AS (SELECT description, a AS typical FROM ranked WHERE n >= 5 AND pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT d.txn_id, d.description, d.value, t.typical FROM debits d JOIN typical t USING (description) WHERE d.a > 3 * t.typical"""
_EXPECTED = settle(cell("date"), cell("installment"), doc_type(cell("doc_type")))
LEDGER_QUALITY_VIOLATIONS_SQL = f"""
WITH e AS (SELECT *, {_EXPECTED} AS expected FROM ledger_entries)
SELECT txn_id, 'bad_status' AS "check" FROM e WHERE classification_review_status IS NOT NULL AND classification_review_status NOT IN ('pending', 'reviewed')
UNION ALL SELECT txn_id, 'missing_period' FROM e WHERE settlement_period IS NULL AND expected IS NOT NULL
UNION ALL SELECT txn_id, 'wrong_period' FROM e WHERE settlement_period IS NOT NULL AND expected IS NOT NULL AND settlement_period <> expected
UNION ALL SELECT txn_id, 'missing_source' FROM e WHERE source_file IS NULL
UNION ALL SELECT txn_id, 'untrimmed' FROM e WHERE description <> {strip('description')}"""

# Rule table.
_RULE_COLS = "rule_id, description, manual_category, manual_subcategory"
LIST_RULES_SQL = f"SELECT {_RULE_COLS} FROM category_rules"
SEARCH_RULES_SQL = f"""
SELECT {_RULE_COLS} FROM category_rules
WHERE contains(lower(description), 'mercad') AND contains(lower(manual_category), 'compras')"""
GET_RULES_BY_ID_SQL = f"SELECT {_RULE_COLS} FROM category_rules WHERE rule_id IN (SELECT rule_id FROM rule_requests)"
FIND_RULES_BY_PATTERN_SQL = (
    f"SELECT {_RULE_COLS} FROM category_rules WHERE description IN (SELECT description FROM rule_requests WHERE action = 'add')"
)

# Replay of the request log: each request sees whether its rule exists through a
# lookup of the latest existence-changing event before it.
_REPLAY = """
reqs AS (SELECT DISTINCT ON (request_id) * FROM rule_requests{where} ORDER BY request_id),
events AS (
  SELECT 0 AS phase, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS ts, CAST(-1 AS BIGINT) AS rid, 'initial' AS action, rule_id,
         CAST(NULL AS VARCHAR[]) AS set_fields, description, manual_category, manual_subcategory
  FROM category_rules
  UNION ALL
  SELECT 1, requested_at, request_id, action, rule_id, set_fields, description, manual_category, manual_subcategory FROM reqs
),
ordered AS (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY phase, ts, rid) AS ord FROM events),
setters AS (
  SELECT rule_id, ord, action IN ('initial', 'add') AS exists_after FROM ordered
  WHERE action IN ('initial', 'delete') OR (action = 'add' AND description IS NOT NULL AND manual_category IS NOT NULL)
),
looked AS (
  SELECT o.*,
    coalesce((SELECT s.exists_after FROM setters s WHERE s.rule_id = o.rule_id AND s.ord < o.ord ORDER BY s.ord DESC LIMIT 1), false) AS existed
  FROM ordered o
),
decided AS (
  SELECT o.*,
    CASE
      WHEN o.action = 'add' AND (o.description IS NULL OR o.manual_category IS NULL) THEN 'missing_field'
      WHEN o.action = 'add' AND o.existed THEN 'duplicate_id'
      WHEN o.action = 'update' AND coalesce(len(o.set_fields), 0) = 0 THEN 'empty_patch'
      WHEN o.action = 'update' AND NOT o.existed THEN 'unknown_rule'
      WHEN o.action = 'update' AND ((list_contains(o.set_fields, 'description') AND o.description IS NULL)
                                 OR (list_contains(o.set_fields, 'manual_category') AND o.manual_category IS NULL)) THEN 'null_required'
    END AS reason
  FROM looked o
),
final AS (
  SELECT rule_id,
    arg_max(action <> 'delete', ord) FILTER (WHERE reason IS NULL AND action IN ('initial', 'add', 'delete')) AS alive,
    arg_max({{'v': description}}, ord) FILTER (WHERE reason IS NULL AND (action IN ('initial', 'add') OR (action = 'update' AND list_contains(set_fields, 'description')))) AS d,
    arg_max({{'v': manual_category}}, ord) FILTER (WHERE reason IS NULL AND (action IN ('initial', 'add') OR (action = 'update' AND list_contains(set_fields, 'manual_category')))) AS c,
    arg_max({{'v': manual_subcategory}}, ord) FILTER (WHERE reason IS NULL AND (action IN ('initial', 'add') OR (action = 'update' AND list_contains(set_fields, 'manual_subcategory')))) AS s
  FROM decided GROUP BY rule_id
)"""


def _replay(where: str = "") -> str:
    return _REPLAY.format(where=where)


_FINAL = "SELECT rule_id, d.v AS description, c.v AS manual_category, s.v AS manual_subcategory FROM final WHERE alive"
APPLY_RULE_REQUESTS_SQL = f"WITH {_replay().strip()} {_FINAL}"
ADD_RULES_SQL = f"WITH {_replay(' WHERE action = ' + chr(39) + 'add' + chr(39)).strip()} {_FINAL}"
PATCH_RULES_SQL = f"WITH {_replay(' WHERE action = ' + chr(39) + 'update' + chr(39)).strip()} {_FINAL}"
RULES_AS_OF_SQL = f"WITH {_replay(' WHERE requested_at <= TIMESTAMPTZ ' + chr(39) + '2024-01-01 00:00:00+00' + chr(39)).strip()} {_FINAL}"
REFUSED_RULE_REQUESTS_SQL = (
    f"WITH {_replay().strip()} SELECT rid AS request_id, action, rule_id, reason FROM decided WHERE reason IS NOT NULL"
)
DELETE_RULES_SQL = f"SELECT {_RULE_COLS} FROM category_rules WHERE rule_id NOT IN (SELECT rule_id FROM rule_requests WHERE action = 'delete')"
_REMAP = """
SELECT rule_id, description,
  CASE WHEN manual_category = 'Mercado' AND manual_subcategory = 'Supermercado' THEN 'Compras'
       WHEN manual_category = 'Viagem' THEN 'Entretenimento'
       WHEN manual_category = 'Transporte' AND manual_subcategory = 'Pedágio' THEN 'Transporte'
       WHEN manual_category = 'Saúde' AND manual_subcategory = 'Consulta' THEN 'Saúde'
       ELSE manual_category END AS manual_category,
  CASE WHEN manual_category = 'Mercado' AND manual_subcategory = 'Supermercado' THEN 'Supermercado'
       WHEN manual_category = 'Viagem' THEN 'Viagem'
       WHEN manual_category = 'Transporte' AND manual_subcategory = 'Pedágio' THEN 'Pedágio/Tag'
       WHEN manual_category = 'Saúde' AND manual_subcategory = 'Consulta' THEN 'Consulta Médica'
       ELSE manual_subcategory END AS manual_subcategory,
  coalesce((manual_category = 'Mercado' AND manual_subcategory = 'Supermercado') OR manual_category = 'Viagem'
        OR (manual_category = 'Transporte' AND manual_subcategory = 'Pedágio')
        OR (manual_category = 'Saúde' AND manual_subcategory = 'Consulta'), false) AS changed
FROM category_rules"""
REMAP_TAXONOMY_SQL = _REMAP
RELABEL_EXACT_SQL = """
SELECT rule_id, description, manual_category,
       CASE WHEN manual_subcategory = 'others' THEN 'Outros' ELSE manual_subcategory END AS manual_subcategory,
       coalesce(manual_subcategory = 'others', false) AS changed
FROM category_rules"""
RELABEL_LOOSE_SQL = f"""
SELECT rule_id, description, manual_category,
       CASE WHEN lower({strip('manual_subcategory')}) = 'others' THEN 'Outros' ELSE manual_subcategory END AS manual_subcategory,
       coalesce(lower({strip('manual_subcategory')}) = 'others', false) AS changed
FROM category_rules"""
RULE_CHANGE_REPORT_SQL = f"""
WITH after AS ({_REMAP})
SELECT r.rule_id, r.description, r.manual_category AS old_category, r.manual_subcategory AS old_subcategory,
       a.manual_category AS new_category, a.manual_subcategory AS new_subcategory
FROM category_rules r JOIN after a USING (rule_id)
WHERE r.manual_category IS DISTINCT FROM a.manual_category OR r.manual_subcategory IS DISTINCT FROM a.manual_subcategory"""
_COMBOS = """
WITH c AS (
  SELECT DISTINCT coalesce(nullif(manual_category, ''), 'Desconhecido') || ' | ' || coalesce(nullif(manual_subcategory, ''), 'Outros') AS combination
  FROM category_rules
)
SELECT combination, CAST(row_number() OVER (ORDER BY combination) AS INTEGER) AS position FROM c"""
TAXONOMY_COMBINATIONS_SQL = _COMBOS
WRITE_TAXONOMY_REPORT_SQL = f"""
WITH t AS ({_COMBOS})
SELECT 1 AS line_no, 'Unique combinations of Category | Subcategory:' AS line
UNION ALL SELECT 2, repeat('-', 45)
UNION ALL SELECT position + 2, combination FROM t"""
AUDIT_RULE_LABELS_SQL = f"""
SELECT CASE WHEN manual_subcategory IS NULL THEN 'null' WHEN manual_subcategory = '' THEN 'empty'
            WHEN manual_subcategory <> {strip('manual_subcategory')} THEN 'padded' ELSE 'clean' END AS state,
       count(*) AS rules
FROM category_rules GROUP BY 1"""
DUPLICATE_RULE_PATTERNS_SQL = """
SELECT lower(description) AS pattern_lower, count(*) AS rules, list_sort(list(rule_id)) AS rule_ids,
       count(DISTINCT {'c': manual_category, 's': manual_subcategory}) AS label_pairs,
       count(DISTINCT {'c': manual_category, 's': manual_subcategory}) > 1 AS conflicting
FROM category_rules WHERE description IS NOT NULL AND description <> '' GROUP BY 1 HAVING count(*) >= 2"""
LIST_STATEMENT_FILES_SQL = "SELECT path, size FROM statement_files WHERE suffix(path, '.csv')"

# Query name to its reference SQL.
ALL: dict[str, str] = {
    "trim_fields": TRIM_FIELDS_SQL,
    "fold_homoglyphs": FOLD_HOMOGLYPHS_SQL,
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "titlecase_banks": TITLECASE_BANKS_SQL,
    "map_doc_types": MAP_DOC_TYPES_SQL,
    "extract_owner_names": EXTRACT_OWNER_NAMES_SQL,
    "reformat_dates": REFORMAT_DATES_SQL,
    "settlement_periods": SETTLEMENT_PERIODS_SQL,
    "tag_lineage": TAG_LINEAGE_SQL,
    "drop_reconciliation_rows": DROP_RECONCILIATION_ROWS_SQL,
    "reject_malformed_rows": REJECT_MALFORMED_ROWS_SQL,
    "rejected_rows_by_reason": REJECTED_ROWS_BY_REASON_SQL,
    "normalize_statements": NORMALIZE_STATEMENTS_SQL,
    "date_format_profile": DATE_FORMAT_PROFILE_SQL,
    "late_files_report": LATE_FILES_REPORT_SQL,
    "dedup_within_batch": DEDUP_WITHIN_BATCH_SQL,
    "dedup_against_ledger": DEDUP_AGAINST_LEDGER_SQL,
    "discarded_duplicates": DISCARDED_DUPLICATES_SQL,
    "ledger_key_collisions": LEDGER_KEY_COLLISIONS_SQL,
    "date_format_duplicates": DATE_FORMAT_DUPLICATES_SQL,
    "new_classified_transactions": NEW_CLASSIFIED_TRANSACTIONS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "pending_transactions": PENDING_TRANSACTIONS_SQL,
    "match_longest_rule": MATCH_LONGEST_RULE_SQL,
    "rank_rules": RANK_RULES_SQL,
    "unmatched_transactions": UNMATCHED_TRANSACTIONS_SQL,
    "reclassify_pending": RECLASSIFY_PENDING_SQL,
    "reclassify_all_whatif": RECLASSIFY_ALL_WHATIF_SQL,
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "shadowed_rules": SHADOWED_RULES_SQL,
    "top_unmatched_descriptions": TOP_UNMATCHED_DESCRIPTIONS_SQL,
    "apply_ledger_edits": APPLY_LEDGER_EDITS_SQL,
    "patch_transactions": PATCH_TRANSACTIONS_SQL,
    "category_spend_by_period": CATEGORY_SPEND_BY_PERIOD_SQL,
    "monthly_cash_flow": MONTHLY_CASH_FLOW_SQL,
    "card_bill_totals": CARD_BILL_TOTALS_SQL,
    "installment_schedule": INSTALLMENT_SCHEDULE_SQL,
    "detect_recurring_charges": DETECT_RECURRING_CHARGES_SQL,
    "unusual_charges": UNUSUAL_CHARGES_SQL,
    "ledger_quality_violations": LEDGER_QUALITY_VIOLATIONS_SQL,
    "list_rules": LIST_RULES_SQL,
    "search_rules": SEARCH_RULES_SQL,
    "get_rules_by_id": GET_RULES_BY_ID_SQL,
    "find_rules_by_pattern": FIND_RULES_BY_PATTERN_SQL,
    "apply_rule_requests": APPLY_RULE_REQUESTS_SQL,
    "add_rules": ADD_RULES_SQL,
    "patch_rules": PATCH_RULES_SQL,
    "rules_as_of": RULES_AS_OF_SQL,
    "refused_rule_requests": REFUSED_RULE_REQUESTS_SQL,
    "delete_rules": DELETE_RULES_SQL,
    "remap_taxonomy": REMAP_TAXONOMY_SQL,
    "relabel_exact": RELABEL_EXACT_SQL,
    "relabel_loose": RELABEL_LOOSE_SQL,
    "rule_change_report": RULE_CHANGE_REPORT_SQL,
    "taxonomy_combinations": TAXONOMY_COMBINATIONS_SQL,
    "write_taxonomy_report": WRITE_TAXONOMY_REPORT_SQL,
    "audit_rule_labels": AUDIT_RULE_LABELS_SQL,
    "duplicate_rule_patterns": DUPLICATE_RULE_PATTERNS_SQL,
    "list_statement_files": LIST_STATEMENT_FILES_SQL,
}
