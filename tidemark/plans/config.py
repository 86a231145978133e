"""Configuration of the securities-market supervision report.

The texts below are data values that inputs contain and outputs must reproduce exactly
(case and spaces count), so they are configuration, not translations.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from decimal import Decimal

from tidemark.operators.rules import CAPITAL, COUNT, SHORTFALL, MetricRule

D = Decimal

# Metric names as they appear in the report's trg_name column.
OWN_FUNDS = "Собственные средства"
SHORTFALL_NAME = "РСС ниже норматива"
BROKERAGE = "Клиенты на БО"
TRUST = "Клиенты ДУ"
DEPOSITARY = "Количество депонентов"

# Tolerance rules per metric: trigger-key suffix, unit, size bands (highest first) and
# fallbacks.  Own funds are banded in millions of rubles.
DEFAULT_RULES = (
    MetricRule(
        OWN_FUNDS, CAPITAL, "РСС", "Руб.",
        bands=((D(7000), D("0.2")), (D(1000), D("0.25")), (D(350), D("0.4")), (D(100), D("0.3")), (D(50), D("0.35"))),
        fallback=D("0.4"),
        scale=D(1000000),
    ),
    MetricRule(SHORTFALL_NAME, SHORTFALL, "МРСС", "-", fallback=D("0")),
    MetricRule(
        BROKERAGE, COUNT, "КБО", "ед.",
        bands=((D(100000), D("0.05")), (D(30000), D("0.07")), (D(10000), D("0.1")), (D(3000), D("0.15")),
               (D(1000), D("0.2")), (D(400), D("0.25")), (D(100), D("0.3")), (D(10), D("0.7"))),
        fallback=D(3), fallback_falling=D(1),
    ),
    MetricRule(
        TRUST, COUNT, "КДУ", "ед.",
        bands=((D(5000), D("0.1")), (D(1000), D("0.15")), (D(500), D("0.2")), (D(100), D("0.25")),
               (D(30), D("0.3")), (D(10), D("0.35"))),
        fallback=D(3), fallback_falling=D(1),
    ),
    MetricRule(
        DEPOSITARY, COUNT, "КД", "ед.",
        bands=((D(100000), D("0.05")), (D(30000), D("0.1")), (D(10000), D("0.15")), (D(5000), D("0.2")),
               (D(1000), D("0.25")), (D(500), D("0.3")), (D(100), D("0.35")), (D(50), D("0.4")), (D(10), D("0.45"))),
        fallback=D(3), fallback_falling=D(1),
    ),
)


@dataclass(frozen=True)
class SupervisionConfig:
    """Everything the report needs to know about the domain; every value is a parameter."""

    # Line of the capital filing form that holds own funds.
    own_funds_line: str = "Размер собственных средств"
    # Licence types: broker, depositary, asset manager, dealer.
    capital_licences: tuple[str, ...] = ("PT_BR", "PT_DP", "PT_SC", "PT_DL")
    client_licences: tuple[str, ...] = ("PT_BR", "PT_DP", "PT_SC")
    full_service_licences: tuple[str, ...] = ("PT_BR", "PT_DP", "PT_SC")
    dealer_licence: str = "PT_DL"
    # Client-count activities (brokerage, trust management, depositary) and their metrics.
    activities: tuple[tuple[str, str], ...] = (
        ("Брокерская деятельность", BROKERAGE),
        ("Доверительное управление", TRUST),
        ("Депозитарная деятельность", DEPOSITARY),
    )
    # Only periods after the cutoff are reported; earlier ones still serve as "was".
    cutoff: datetime = datetime(2021, 12, 31)
    prior_min_days: int = 27
    prior_max_days: int = 32
    # Capital metrics use original filings, or else each firm's latest correction for a date.
    use_corrections: bool = False
    # Constant labels: period ("month") and entity class.
    period: str = "месяц"
    views: str = "ПУРЦБ"
    # Defaults when no curator, department or category is valid on the date.
    default_curator: str = "-"
    default_department: str = "ДИФР"
    default_category: str = "Малые"
    # Routing: rows of capital metrics for firms that are not large and not supervised by
    # the default department go to the second unit.
    large_category: str = "Крупные"
    route_target: str = "ВВГУ"
    route_none: str = "-"
    routed_metrics: tuple[str, ...] = (SHORTFALL_NAME, OWN_FUNDS)
    # Credit organisation / non-credit financial organisation.
    credit_sign: str = "КО"
    non_credit_sign: str = "НФО"
    # Trigger key prefix.
    key_prefix: str = "ТР_"
    rules: tuple[MetricRule, ...] = field(default=DEFAULT_RULES)

    def with_rules(self, rules) -> SupervisionConfig:
        return replace(self, rules=tuple(rules))

    def rule(self, name: str) -> MetricRule:
        return next(r for r in self.rules if r.name == name)


DEFAULT = SupervisionConfig()
