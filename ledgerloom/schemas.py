"""Table schemas and the allowed values of categorical fields."""

# Allowed values for a transaction's categorical fields.
SOURCE_TYPES = (
    "platform",
    "agency",
    "tuition",
    "govt",
    "refund",
    "dd",
    "pos",
    "atm",
    "cash_deposit",
    "cheque",
    "p2p",
    "fraud_like",
)
RISK_FLAGS = (
    "gambling",
    "unexplained inflow",
    "synthetic_loop",
    "fraud_like",
    "overdraft_fee",
    "bounced_dd",
)
TRANSACTION_TYPES = ("CREDIT", "DEBIT")
CURRENCIES = ("GBP", "USD", "EUR")

# Allowed payment methods for a persona's declared income events.
INCOME_EVENT_TYPES = ("BACS", "FPS", "CHQ", "CASH")

# Merchant category codes (ISO 18245) for gambling and miscellaneous retail.
GAMBLING_MCC = "7995"
GENERAL_RETAIL_MCC = "5999"

# The two pipeline stages that call a model.
STAGES = ("personas", "transactions")

# Transaction and account holder columns of a bank statement, in file order.
STATEMENT_COLUMNS = (
    "timestamp",
    "amount",
    "transaction_type",
    "currency",
    "description_raw",
    "user_id",
)
ACCOUNT_HOLDER_COLUMNS = (
    "full_name",
    "age",
    "gender",
    "location",
    "ethnicity",
    "user_id",
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
STRING_ARRAY_TYPE = "array<string>"

# Schemas map field name -> type. A dict is a nested struct, and [dict] is an array of structs.
TRANSACTION_FIELDS = {
    "timestamp": "timestamp",
    "amount": MONEY_TYPE,
    "transaction_type": "string",
    "currency": "string",
    "description_raw": "string",
    "description_cleaned": "string",
    "merchant_name": "string",
    "mcc": "string",
    "is_income": "boolean",
    "risk_flag": "string",
    "source_type": "string",
}
INCOME_EVENT_FIELDS = {
    "date": "date",
    "amount": MONEY_TYPE,
    "type": "string",
    "source": "string",
}
INCOME_STREAMS_FIELDS = {
    "formal_sources": STRING_ARRAY_TYPE,
    "informal_sources": STRING_ARRAY_TYPE,
    "government_support": STRING_ARRAY_TYPE,
    "employers_last_6_months": STRING_ARRAY_TYPE,
    "payment_frequency": "string",
    "average_monthly_income_in_gbp": MONEY_TYPE,
    "monthly_income_variance_in_percent": "double",
    "monthly_income_standard_deviation_in_gbp": MONEY_TYPE,
    "income_events_last_6_months": [INCOME_EVENT_FIELDS],
}
EXPENSE_BEHAVIOR_FIELDS = {
    "spend_categories": STRING_ARRAY_TYPE,
    "regular_obligations": STRING_ARRAY_TYPE,
    "financial_stress_signals": STRING_ARRAY_TYPE,
}
PERSONA_FIELDS = {
    "full_name": "string",
    "age": "int",
    "gender": "string",
    "location": "string",
    "ethnicity": "string",
    "occupations": STRING_ARRAY_TYPE,
    "persona_summary": "string",
    "income_streams": INCOME_STREAMS_FIELDS,
    "expense_behavior": EXPENSE_BEHAVIOR_FIELDS,
    "notable_events": STRING_ARRAY_TYPE,
    "income_estimation_challenges": STRING_ARRAY_TYPE,
}

# Short aliases that models often use for the three income statistics, keyed by canonical field name.
FIELD_ALIASES = {
    "average_monthly_income_in_gbp": "average_monthly_income_gbp",
    "monthly_income_variance_in_percent": "monthly_income_variance_pct",
    "monthly_income_standard_deviation_in_gbp": "monthly_income_std_dev_gbp",
}

TypeSpec = str | list | dict


def to_sql_type(type_spec: TypeSpec) -> str:
    """Convert a type spec to a Spark SQL type string."""
    if isinstance(type_spec, dict):
        return "struct<{}>".format(
            ", ".join(
                f"{name}: {to_sql_type(field_type)}"
                for name, field_type in type_spec.items()
            )
        )
    return (
        f"array<{to_sql_type(type_spec[0])}>"
        if isinstance(type_spec, list)
        else type_spec
    )


def to_schema_ddl(columns: dict[str, TypeSpec]) -> str:
    """Convert a mapping of column names to type specs into a DDL schema string for Spark readers."""
    return ", ".join(
        f"{name} {to_sql_type(type_spec)}" for name, type_spec in columns.items()
    )


_STORED_TRANSACTION_FIELDS = {
    "txn_id": "bigint",
    "user_id": "string",
    **{
        name: field_type
        for name, field_type in TRANSACTION_FIELDS.items()
        if name != "description_cleaned"
    },
}
_MODEL_SETTINGS_FIELDS = {
    "model": "string",
    "temperature": "double",
    "max_tokens": "int",
}
_BATCH_FIELDS = {"batch_start": "bigint", "batch_n": "int"}
REPLY_FIELDS = {
    "completed_at": "timestamp",
    "content": "string",
    "error": "string",
    "prompt_tokens": "int",
    "completion_tokens": "int",
}

# The first column of each table is its primary key. Reply tables may contain exact duplicates from redelivery.
TABLE_SCHEMAS = {
    "ledger": {**_STORED_TRANSACTION_FIELDS, "received_at": "timestamp"},
    "seeded_ledger": _STORED_TRANSACTION_FIELDS,
    "personas": {"persona_no": "bigint", "user_id": "string", **PERSONA_FIELDS},
    "model_requests": {
        "request_id": "bigint",
        "stage": "string",
        **_BATCH_FIELDS,
        "user_id": "string",
        "messages": [{"role": "string", "content": "string"}],
        **_MODEL_SETTINGS_FIELDS,
        "requested_at": "timestamp",
    },
    "persona_replies": {
        "reply_id": "bigint",
        "request_id": "bigint",
        **_BATCH_FIELDS,
        **REPLY_FIELDS,
    },
    "ledger_replies": {
        "reply_id": "bigint",
        "request_id": "bigint",
        "user_id": "string",
        **REPLY_FIELDS,
    },
    "ledger_files": {
        "file_name": "string",
        "modified_at": "timestamp",
        "content": "string",
    },
    "persona_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "content": "string",
    },
    "run_settings": {
        "run_id": "bigint",
        "num_users": "bigint",
        "months": "int",
        "batch_size": "int",
        **_MODEL_SETTINGS_FIELDS,
    },
    "opening_balances": {"user_id": "string", "balance": MONEY_TYPE},
    "counterparties": {
        "alias_id": "bigint",
        "alias": "string",
        "name": "string",
        "source_type": "string",
        "category": "string",
        "mcc": "string",
        "priority": "int",
    },
    "model_prices": {"model": "string", "usd_per_1k": "decimal(10,6)"},
}
