"""Output paths for a dataset's files and tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ledgerloom.session import new_scratch_path

# File names that downstream consumers expect for the persona table and its unlabelled projection.
PERSONA_FILE = "personas.csv"
ACCOUNT_HOLDER_FILE = "personas_stmt.csv"


@dataclass(frozen=True)
class OutputLayout:
    """The layout of an output directory."""

    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> OutputLayout:
        """Create a layout rooted at `folder`, defaulting to a new path in the shared scratch space."""
        return cls(folder or new_scratch_path(spark, "output"))

    @property
    def ledgers(self) -> str:
        return f"{self.folder}/transactions"

    @property
    def statements(self) -> str:
        return f"{self.folder}/transactions_stmt"

    @property
    def holders(self) -> str:
        return f"{self.folder}/holders"

    def table(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def report(self, name: str) -> str:
        return f"{self.folder}/reports/{name}"

    def result(self, job_name: str) -> str:
        return f"{self.folder}/results/{job_name}"

    def new_model(self, name: str) -> str:
        """Return a timestamped path for a new model. Older models are kept, as scoring jobs may still use them."""
        return f"{self.folder}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
