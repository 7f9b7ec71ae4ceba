"""Reference data for generating personas. All business names are fictional."""

from __future__ import annotations

from dataclasses import dataclass

# Given names alternate between female and male.
GIVEN_NAMES = (
    "Abigail",
    "Adam",
    "Aisha",
    "Bilal",
    "Bronwen",
    "Callum",
    "Chloe",
    "Daniel",
    "Deborah",
    "Emeka",
    "Eleni",
    "Fraser",
    "Freya",
    "Gareth",
    "Grace",
    "Harjit",
    "Imogen",
    "Idris",
    "Jasmine",
    "Jakub",
    "Kasia",
    "Kwame",
    "Leila",
    "Liam",
    "Mei",
    "Marcus",
    "Niamh",
    "Nikhil",
    "Olivia",
    "Owen",
    "Priya",
    "Patrick",
    "Rosa",
    "Reuben",
    "Shona",
    "Samuel",
    "Tamsin",
    "Tariq",
    "Yasmin",
    "Wesley",
)
SURNAMES = (
    "Abbott",
    "Adeyemi",
    "Ahmed",
    "Baines",
    "Begum",
    "Campbell",
    "Chen",
    "Costa",
    "Davies",
    "Doyle",
    "Ellis",
    "Farooq",
    "Fletcher",
    "Gill",
    "Grant",
    "Hughes",
    "Iqbal",
    "Jenkins",
    "Kaur",
    "Kowalski",
    "Lambert",
    "MacLeod",
    "Mensah",
    "Murray",
    "Nowak",
    "Okafor",
    "Osborne",
    "Patel",
    "Popescu",
    "Quinn",
    "Rahman",
    "Rees",
    "Shah",
    "Sutton",
    "Thomas",
    "Underwood",
    "Vaughan",
    "Walsh",
    "Wong",
    "Young",
)
LOCATIONS = (
    "Aberdeen",
    "Belfast",
    "Birmingham",
    "Bradford",
    "Brighton",
    "Bristol",
    "Cardiff",
    "Coventry",
    "Derby",
    "Dundee",
    "Edinburgh",
    "Exeter",
    "Glasgow",
    "Hull",
    "Leeds",
    "Leicester",
    "Liverpool",
    "London",
    "Luton",
    "Manchester",
    "Newcastle",
    "Norwich",
    "Nottingham",
    "Plymouth",
    "Preston",
    "Reading",
    "Sheffield",
    "Southampton",
    "Swansea",
    "York",
)
ETHNICITIES = ("Asian", "Black", "Mixed", "White", "Other", "Not stated")
AGES = range(18, 76)

# Payers of formal income and benefits, keyed by source type.
PAYERS = {
    "platform": (
        "Quickspoke Rides",
        "Parcelhop Couriers",
        "Oddjobbery Tasks",
        "Stallwick Bazaar",
    ),
    "agency": (
        "Northgale Staffing",
        "Brindlemoor Temps",
        "Harrowfen Recruitment",
        "Tidewell Agency",
    ),
    "govt": (
        "Universal Credit",
        "Child Benefit",
        "Housing Benefit",
        "Carer's Allowance",
    ),
}

# Relative weight of each expense category in a household budget.
BILL_WEIGHTS = {
    "rent": 30.0,
    "energy": 5.0,
    "phone": 1.5,
    "insurance": 3.0,
    "loans": 7.0,
    "subscriptions": 1.0,
}
SHOPPING_WEIGHTS = {
    "groceries": 10.0,
    "fuel": 6.0,
    "takeaway": 3.0,
    "dining": 4.0,
    "transport": 3.0,
    "clothing": 4.0,
    "home": 5.0,
    "pharmacy": 1.5,
    "electronics": 5.0,
    "travel": 7.0,
}
LIFE_EVENTS = (
    "Moved flat",
    "Replaced a work vehicle",
    "Took two weeks off sick",
    "Lost a regular client",
)


@dataclass(frozen=True)
class Archetype:
    """An earner profile whose income is hard to assess. `variance` is the typical range of income variance, in percent."""

    name: str
    occupations: tuple[str, ...]
    platforms: int
    agencies: int
    informal_sources: tuple[str, ...]
    benefit_chance: float
    payment_frequency: str
    variance: tuple[float, float]
    challenge: str


ARCHETYPES = (
    Archetype(
        "gig",
        ("Private-hire Chauffeur", "Cycle Courier", "Errand Runner"),
        2,
        0,
        (),
        0.15,
        "weekly",
        (12, 30),
        "Payouts vary and come under changing names",
    ),
    Archetype(
        "freelance",
        ("Illustrator", "Web Developer", "Translator"),
        0,
        1,
        ("Invoiced jobs",),
        0.05,
        "monthly, plus irregular invoices",
        (22, 40),
        "Clients pay late and in lumps",
    ),
    Archetype(
        "multi_source",
        ("Shop Assistant", "Craft Seller", "Language Tutor"),
        1,
        1,
        ("Private lessons",),
        0.1,
        "weekly, monthly and weekly lessons",
        (10, 25),
        "Small inflows are scattered over many payers",
    ),
    Archetype(
        "sole_trader",
        ("Plasterer", "Hairdresser", "Gardener"),
        0,
        0,
        ("Invoiced jobs", "Cash takings"),
        0.05,
        "irregular",
        (18, 36),
        "Business and household share one account",
    ),
    Archetype(
        "seasonal",
        ("Festival Steward", "Fruit Packer", "Relief Nurse"),
        0,
        2,
        (),
        0.3,
        "fortnightly, with irregular extra shifts",
        (60, 90),
        "Busy months are followed by ones without pay",
    ),
    Archetype(
        "commission",
        ("Lettings Negotiator", "Kitchen Salesperson", "Recruiter"),
        0,
        2,
        (),
        0.0,
        "monthly, plus irregular commission",
        (25, 40),
        "Bonuses lift the average above a usual month",
    ),
    Archetype(
        "cash_heavy",
        ("Market Trader", "Window Cleaner", "Busker"),
        0,
        0,
        ("Cash takings",),
        0.15,
        "weekly",
        (12, 30),
        "Cash deposits do not show where they came from",
    ),
    Archetype(
        "blended",
        ("Care Worker", "Music Tutor", "Copywriter"),
        0,
        1,
        ("Private lessons", "Invoiced jobs"),
        1.0,
        "fortnightly, plus irregular side work",
        (15, 32),
        "Wages, side work and benefits overlap",
    ),
)

# Maps each edge case to a description of why it is misleading.
EDGE_CASES = {
    "one_off_transfer": "A single large transfer from a relative inflates apparent income",
    "fraudulent_peer_income": "An acquaintance sends monthly transfers dressed up as wages",
    "unverifiable": "The statement looks tidy, but its credits name no payer that can be checked",
}
