"""Definitions shared by all jobs: funnel steps, experiment arms and decision thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from types import MappingProxyType


@dataclass(frozen=True)
class Step:
    """A funnel step with its column names and report labels."""

    name: str
    label: str
    short_label: str
    flag: str

    @property
    def users(self) -> str:
        """Name of the column that counts the visitors who reach this step."""
        return f"{self.name}_users"


HOME = Step("home", "Home Page", "Home", "visited_home")
SEARCH = Step("search", "Search Page", "Search", "visited_search")
PAYMENT = Step("payment", "Payment Page", "Payment", "visited_payment")
CONFIRMATION = Step(
    "confirmation", "Confirmation Page", "Confirm", "completed_purchase"
)
FUNNEL = (HOME, SEARCH, PAYMENT, CONFIRMATION)
# The steps required for payment analysis.
CHECKOUT = (HOME, PAYMENT, CONFIRMATION)


def transition_label(from_step: Step, to_step: Step) -> str:
    """Return the report label for the transition between two steps."""
    return f"{from_step.short_label} → {to_step.short_label}"


# Visitor segment dimensions, and the values that studies compare.
DIMENSIONS = ("device", "gender")
DEVICES = ("desktop", "mobile")
GENDERS = ("female", "male")
UNKNOWN_SEGMENT = "unknown"

# Experiment arms, the expected page for each, and the countries with a planned test.
CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)
EXPECTED_PAGES = MappingProxyType({CONTROL: "old_page", TREATMENT: "new_page"})
COUNTRIES = ("US", "UK", "CA")
UNKNOWN_COUNTRY = "Unknown"

# Default decision thresholds.
ALPHA = 0.05
Z_95 = 1.96
Z_POWER_80 = 0.8416
PRACTICAL_LIFT_PP = 1.0
MIN_ARM_USERS = 100
MONTH_DAYS = 30
