"""Shared job parameters and their defaults."""

from dataclasses import dataclass

SEED = 42

# Label of a business that belongs to no segment: density noise or a trimmed outlier.
NOISE_LABEL = -1

# Number of leading components used for clustering and mapping.
CLUSTERED_COMPONENTS = 50

# Key columns that identify a city.
CITY = ("state_clean", "city_clean")


@dataclass(frozen=True)
class Region:
    """Case-insensitive region filter: exact match on state, substring match on city."""

    state: str = "pa"
    city: str = "philadelphia"


@dataclass(frozen=True)
class Thresholds:
    """Minimum review counts for a business's or user's mean rating to be considered reliable."""

    business: int = 8
    user: int = 5
