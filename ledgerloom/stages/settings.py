"""Run settings and prompt templates."""

from __future__ import annotations

from dataclasses import dataclass, field

from ledgerloom.operators.audits import TUITION_PER_WEEK, TRANSACTION_COUNT_RANGE
from ledgerloom.operators.completion import ModelSettings
from ledgerloom.operators.flows import (
    FOLLOWUP_COUNT_RANGE,
    FOLLOWUP_DAY_RANGE,
    ROUND_TRIP_HOURS,
)
from ledgerloom.operators.personas import INCOME_RANGE
from ledgerloom.operators.reconcile import INCOME_TOLERANCE_PERCENT
from ledgerloom.operators.spending import SPENDING_PERCENT_RANGE
from ledgerloom.schemas import (
    INCOME_EVENT_TYPES,
    PERSONA_FIELDS,
    RISK_FLAGS,
    SOURCE_TYPES,
    TRANSACTION_FIELDS,
    to_sql_type,
)

BRIEF_PERSONA_PROMPT = "Invent {n} distinct people as a JSON array. Batch {batch}."
BRIEF_LEDGER_PROMPT = "Invent {months} months of bank activity for:\n{persona}"


def _format_range(bounds: tuple[int, int]) -> str:
    return "{} to {}".format(*bounds)


# The full prompts use the same schemas and thresholds as the audits, which keeps the two in sync.
PERSONA_PROMPT = f"""{BRIEF_PERSONA_PROMPT}
They live in the UK and earn {_format_range(INCOME_RANGE)} pounds a month in ways that a lender would find hard to assess:
gig, freelance, seasonal, commission or cash work, sole trading, or a mix. Let a few have income that a one-off
transfer inflates, that peers fake, or that cannot be verified. Income events have one of the types
{", ".join(INCOME_EVENT_TYPES)}. Answer with the array alone, each object having this shape:
{to_sql_type(PERSONA_FIELDS)}"""

LEDGER_PROMPT = f"""{BRIEF_LEDGER_PROMPT}
Answer with a JSON array alone, of {_format_range(TRANSACTION_COUNT_RANGE)} objects of this shape:
{to_sql_type(TRANSACTION_FIELDS)}
Timestamps are ISO 8601 with an offset. Money in is a positive CREDIT and money out a negative DEBIT.
source_type is one of {", ".join(SOURCE_TYPES)}.
risk_flag is null or one of {", ".join(RISK_FLAGS)}.
The answer is checked as follows. Income is within {INCOME_TOLERANCE_PERCENT}% of the declared average, arrives at the declared
frequency and varies as declared. Spending is {_format_range(SPENDING_PERCENT_RANGE)}% of it. No week has more than {TUITION_PER_WEEK}
tuition payments, and no day has the same row twice. Card rows have a merchant and a category code. Each suspicious
credit has {_format_range(FOLLOWUP_COUNT_RANGE)} outflows {_format_range(FOLLOWUP_DAY_RANGE)} days later, and a synthetic loop leaves within
{ROUND_TRIP_HOURS} hours. description_raw is terse capitals with payment codes, and varies for one party."""

RETRY_PROMPT = (
    LEDGER_PROMPT + "\nThe last attempt for this person failed on: {problems}."
)


@dataclass(frozen=True)
class RunSettings:
    """Dataset size, model and prompt settings. A stage does not start if its estimated cost exceeds `max_stage_usd`."""

    num_users: int
    months: int = 6
    batch_size: int = 10
    model: ModelSettings = field(default_factory=ModelSettings)
    persona_prompt: str = PERSONA_PROMPT
    ledger_prompt: str = LEDGER_PROMPT
    max_stage_usd: float | None = None

    def validate(self) -> None:
        """Raise a `ValueError` listing all invalid settings, if there are any."""
        sizes = {
            name: getattr(self, name) for name in ("num_users", "months", "batch_size")
        }
        errors = [
            f"{name} must be a positive integer, not {value!r}"
            for name, value in (sizes | {"max_tokens": self.model.max_tokens}).items()
            if type(value) is not int or value < 1
        ]
        for name, placeholder in (
            ("persona_prompt", "{n}"),
            ("ledger_prompt", "{persona}"),
        ):
            if placeholder not in getattr(self, name):
                errors.append(f"{name} must contain {placeholder}")
        if errors:
            raise ValueError("Invalid run settings: " + "; ".join(errors))
