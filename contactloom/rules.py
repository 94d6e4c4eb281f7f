"""Business rule configuration. Operators use these values instead of hard-coding them."""

from dataclasses import dataclass, field
from datetime import date

# Labels used in the source feeds.
INBOUND = "inbound"
VOICE = "voice"
MESSAGE = "message"
ANONYMOUS_CUSTOMER = "ANONYMOUS"
PORTUGUESE = "PT"

# Labels used in the interaction table.
HUMAN = "HUMAN"
NOT_HUMAN = "NOT_HUMAN"
BOTH = "BOTH"
MESSAGING_BOT = "bot_wsp"
CASES = "CASES"
NO_VENDOR = "NO_FACTORY"
BRAZIL = "BR"
OTHER_MARKETS = "SSC"
UNCLASSIFIED = "S/I"


@dataclass(frozen=True)
class TicketRules:
    """Filters that separate real customer cases from split, automated, test and internal records."""

    years: tuple[int, ...] = (2024, 2025, 2026)
    split_tag_patterns: tuple[str, ...] = (
        "%monoquebrado%",
        "%multiquebrado%",
        "%project_child%",
    )
    min_seconds_open: int = 10
    # Compared with upper-cased text.
    system_agent: str = "SYSTEM AGENT"
    test_subject: str = "TEST GOPE"
    internal_team_words: tuple[str, ...] = ("SOPORTE", "SUPORTE")
    excluded_forms: tuple[str, ...] = (
        "AGWS",
        "WEB DEVOLUCIONES",
        "URA",
        "SPECIAL SERVICES",
    )
    # This team's tickets are included only when they use this form.
    exception_team: str = "HVC KON BR"
    exception_form: str = "SPECIAL SERVICES"


@dataclass(frozen=True)
class QueueRules:
    """LIKE patterns that map a queue name to its vendor and language. The first match wins."""

    ignored_patterns: tuple[str, ...] = ("%GSS%", "%CARGO%")
    ignored_names: tuple[str, ...] = (
        "EPA_TRIGGER",
        "SCRIPT_FS_CONSULT",
        "SCRIPT_CC_CONSULT",
        "SCRIPT_BAGGAGE_PROBLEM_TRANSFER",
        "AMC_SERVICIO_PAQUETES_FFP",
        "AMC_SERVICIO_PAQUETES_NFFP",
    )
    vendors: tuple[tuple[str, str], ...] = (
        ("AMC%", "AMC"),
        ("KON_BR%", "KON_BR"),
        ("SUPORTE%", "SUPORTE"),
        ("FS_CC%", "FS_CC"),
        ("FS%", "FS"),
        ("EST_SOPORTE%", "ESTADO"),
        ("S02_EST%", "ESTADO"),
        ("KON%", "KON"),
        ("AEC%", "AEC"),
        ("LT%", "LT"),
        ("HVC_BLACK%", "HVC_BLACK"),
        ("LAE%", "LAE"),
    )
    languages: tuple[tuple[str, str], ...] = (
        ("%PT", "PT"),
        ("%ES", "ES"),
        ("%EN", "EN"),
        ("KON_BR%", "PT"),
        ("SUPORTE%", "PT"),
        ("%BR", "PT"),
        ("%SSC", "ES"),
        ("MAIN_HELPCENTER", "PT"),
    )
    min_legs_for_zone: int = 100


@dataclass(frozen=True)
class Rules:
    """Rules that determine which rows are reported. The reporting window ends the day before ``run_date``."""

    run_date: date = field(default_factory=date.today)
    window_start: date = date(2024, 1, 1)
    vendors: tuple[str, ...] = ("AeC", "Almacontact", "KONECTA BR", "Konecta")
    excluded_queue_word: str = "CARGO"
    # Placeholder conversation IDs, where None means a null ID. Each leg with such an ID stays a separate row
    # and matches nothing in joins. Otherwise these legs would be aggregated into one oversized row.
    placeholder_ids: tuple[str | None, ...] = ()
    tickets: TicketRules = TicketRules()
    queues: QueueRules = QueueRules()


# Named queries default to a fixed run date so that their results are reproducible.
CLOSING_RULES = Rules(run_date=date(2026, 3, 1))
