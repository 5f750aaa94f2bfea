"""Values the cleaning and classification jobs must reproduce exactly.

They are plain data so that a team in another locale can pass its own values to
the operators that take them as parameters.
"""

# The ten columns every statement file must carry, in the order the raw tables use.
REQUIRED_COLUMNS = (
    "amount",
    "date",
    "description",
    "installments",
    "category",
    "bank",
    "doc_type",
    "owner",
    "extraction_date",
    "payment_date",
)

# Marker the banks put in the description of balance-adjustment lines.
RECONCILIATION_MARKER = "RECONCILIATION_DIFFERENCE"

# Currency sign removed from amounts (case-sensitive).
CURRENCY_SIGN = "R$"

# Statement types as exported by the banks (lower case) and their ledger names.
DOC_TYPE_NAMES = {
    "bank statement": "conta corrente",
    "credit card statement": "cartão de crédito",
}

# Ledger name of a credit-card statement: only these rows get an installment offset.
CARD_DOC_TYPE = "cartão de crédito"

# Look-alike letters folded to Latin, position by position, in descriptions only:
# Greek capitals, Greek small letters, Cyrillic capitals, Cyrillic small letters.
HOMOGLYPHS_FROM = "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" + "αεικνορτυχ" + "АВЕКМНОРСТХУ" + "аеорсх"
HOMOGLYPHS_TO = "ABEZHIKMNOPTYX" + "aeikvoptux" + "ABEKMHOPCTXY" + "aeopcx"

# Review states of a ledger row.
PENDING = "pending"
REVIEWED = "reviewed"

# Labels used when a rule lacks a category or subcategory (taxonomy report).
DEFAULT_CATEGORY = "Desconhecido"
DEFAULT_SUBCATEGORY = "Outros"

# Title and rule line of the taxonomy text report.
TAXONOMY_REPORT_TITLE = "Unique combinations of Category | Subcategory:"
TAXONOMY_REPORT_RULE = "-" * 45

# Ordered label remapping for legacy rules: (category, subcategory or None for
# any) -> (new category, new subcategory). First matching entry wins.
TAXONOMY_REMAP = (
    (("Mercado", "Supermercado"), ("Compras", "Supermercado")),
    (("Viagem", None), ("Entretenimento", "Viagem")),
    (("Transporte", "Pedágio"), ("Transporte", "Pedágio/Tag")),
    (("Saúde", "Consulta"), ("Saúde", "Consulta Médica")),
)

# The subcategory spelled 'others' by older rules and the label that replaces it.
OTHERS_LABEL = "others"
OTHERS_REPLACEMENT = "Outros"

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a regex class that both Java and RE2 accept.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WHITE_SPACE_CLASS = "[^" + WHITE_SPACE_CLASS[1:]

# Cased letters (upper, lower and title case) for Python-style title casing.
CASED_LETTER_CLASS = r"[\p{Lu}\p{Ll}\p{Lt}]"
UNCASED_CLASS = r"[^\p{Lu}\p{Ll}\p{Lt}]"

# Fields of the transaction model that manual ledger edits may set.
EDITABLE_LEDGER_FIELDS = (
    "category",
    "subcategory",
    "classification_review_status",
    "description",
    "owner",
)

# Fields of a rule that requests may set.
RULE_FIELDS = ("description", "manual_category", "manual_subcategory")
