"""Business rules for market eligibility, lead scoring and customer lifetime value."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from datetime import date

from garimpo.errors import ConfigurationError

# Segment labels used in all outputs.
HIGH_TICKET = "High Ticket"
LOW_TICKET = "Low Ticket"
INACTIVE = "Inativa"


def _validate_field_types(config: Rules | ScoreWeights) -> None:
    """Raise if a field's type differs from its default's, such as a code given as a number."""

    def matches_type(value: object, default: object) -> bool:
        if isinstance(default, tuple):
            return isinstance(value, tuple) and all(
                matches_type(item, default[0]) for item in value
            )
        return isinstance(
            value, (int, float) if isinstance(default, float) else type(default)
        )

    for field in fields(config):
        if not matches_type(getattr(config, field.name), field.default):
            raise ConfigurationError(
                f"{field.name} needs a value like {field.default!r}"
            )


@dataclass(frozen=True)
class ScoreWeights:
    """Points awarded for each of the five propensity criteria."""

    active: int = 30
    sector: int = 25
    age: int = 20
    partners: int = 15
    high_ticket: int = 10

    def __post_init__(self) -> None:
        _validate_field_types(self)


@dataclass(frozen=True)
class Rules:
    """Business rule parameters for a run. Derive variants with ``dataclasses.replace``."""

    # Registry snapshot date. Ages are computed from it rather than the wall clock, so runs are
    # reproducible.
    as_of: date = date(2026, 6, 1)

    # Legal forms excluded from prospecting: public bodies, foundations, condominiums, etc.
    excluded_forms: tuple[str, ...] = (
        "1031",
        "1120",
        "1244",
        "1333",
        "3069",
        "3085",
        "3999",
        "4014",
    )
    # Registration status values that mean active, across both input layouts.
    active_statuses: tuple[str, ...] = ("02", "2", "ATIVA", "ACTIVE")

    # A company qualifies as High Ticket by size class, or by both legal form and share capital.
    high_ticket_sizes: tuple[str, ...] = ("5",)
    high_ticket_forms: tuple[str, ...] = ("2054", "2062")
    high_ticket_capital: float = 500_000.0

    weights: ScoreWeights = ScoreWeights()
    sections_of_interest: tuple[str, ...] = (
        "C",
        "F",
        "G",
        "H",
        "I",
        "J",
        "K",
        "M",
        "N",
        "Q",
    )
    min_years: float = 2.0
    min_partners: int = 2
    lead_cut: int = 61

    # Estimated lifetime value per customer, in whole currency units.
    high_ticket_value: int = 48_000
    low_ticket_value: int = 3_600

    # Expected range (inclusive) for the percentage of active companies that are High Ticket.
    high_ticket_share: tuple[float, float] = (2.0, 25.0)

    def __post_init__(self) -> None:
        _validate_field_types(self)

    @property
    def segment_values(self) -> dict[str, int]:
        """Customer lifetime value for each active segment."""
        return {HIGH_TICKET: self.high_ticket_value, LOW_TICKET: self.low_ticket_value}

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Build rules from a JSON object of overrides. Omitted fields keep their defaults."""
        try:
            overrides = {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in dict(json.loads(text)).items()
            }
            if "as_of" in overrides:
                overrides["as_of"] = date.fromisoformat(overrides["as_of"])
            if "weights" in overrides:
                overrides["weights"] = ScoreWeights(**overrides["weights"])
            return cls(**overrides)
        except (TypeError, ValueError) as error:
            raise ConfigurationError(f"Invalid rules: {error}") from error


DEFAULT_RULES = Rules()
