"""Input schemas, keys, money types and report layouts."""

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(24,2)"
WIDE_TOTAL_TYPE = "decimal(28,2)"

# A subaccount is one company's account with one third party. The ledger key adds the period.
SUBACCOUNT_KEY = ("company_id", "chart_id", "account", "party_id")
LEDGER_KEY = (*SUBACCOUNT_KEY, "period")
ACCOUNT_KEY = ("account", "chart_id")
PARTY_FIELDS = ("party_tax_id", "party_name", "party_type")

TABLE_SCHEMAS = {
    "movements": (
        "movement_id bigint, company_id bigint, chart_id bigint, account string, party_id bigint,"
        f" period int, amount {MONEY_TYPE}, voucher_id bigint, posted_at timestamp, memo string"
    ),
    "balances": (
        "company_id bigint, chart_id bigint, account string, party_id bigint, period int,"
        f" opening {MONEY_TYPE}, closing {MONEY_TYPE}"
    ),
    "companies": (
        "company_id bigint, company_name string, filer_tax_id string, parent_company_id bigint"
    ),
    "parties": "party_id bigint, party_tax_id string, party_name string, party_type string",
    "accounts": "account string, chart_id bigint, description string",
    "tax_rules": "rule_no bigint, description string, rate decimal(5,4), sign int, concept string",
    "payables": (
        "party_tax_id double, party_name string, amount double, account double, invoice_no string"
    ),
    "inbox_files": "file_path string, modified_at timestamp, file_bytes binary",
    "party_updates": (
        "update_id bigint, party_id bigint, changed_at timestamp, op string,"
        " party_tax_id string, party_name string, party_type string"
    ),
    "party_tax_forms": "form_id bigint, party_id bigint, received_at timestamp, check_digit string",
}

# The three reports don't need these columns. If a ledger omits them, only jobs that use them fail.
OPTIONAL_COLUMNS = frozenset(
    {
        "movement_id",
        "voucher_id",
        "posted_at",
        "memo",
        "parent_company_id",
        "invoice_no",
    }
)

# Report columns in output order, mapped to the headers that the tax team uses.
DETAIL_HEADERS = {
    "account": "CUENTA",
    "party_tax_id": "NIT_TERCERO",
    "party_name": "NOMBRE_TERCERO",
    "party_type": "TIPO",
    "description": "DESCRIPCION",
    "company_id": "CODIGO_EMPRESA",
    "company_name": "NOMBRE_EMPRESA",
    "opening": "INICIAL",
    "amount": "VALOR",
    "balance": "SALDO",
    "period": "PERIODO",
    "chart_id": "ETCT",
    "base": "BASE",
    "withheld": "RETENCION",
    "concept": "CONCEPTO",
    "concept_by_type": "CONCEPTO_TIPO",
}
PAYABLES_HEADERS = {
    column: header
    for column, header in DETAIL_HEADERS.items()
    if column != "concept_by_type"
}
SUMMARY_HEADERS = {
    "company_id": "COD",
    "company_name": "NOM",
    "filer_tax_id": "NIT",
    "account_group": "CTA",
    "balance": "SALD",
}
