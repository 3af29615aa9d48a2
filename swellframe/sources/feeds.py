"""Record schemas and bronze column mappings for the surf provider's six JSON feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

WINDOW_DAYS = 16


@dataclass(frozen=True)
class Feed:
    """A feed definition. A successful response contains its records in the ``data.<name>`` array.

    Attributes:
        record: Schema of a record. Undeclared fields are ignored.
        columns: Maps each bronze column to its field path under ``record`` or ``component``.
        components: Name of the nested array to explode into one row per element, if any.
        epochs: Columns in epoch seconds. The first is the row's event time.
        window_days: Number of days covered by one request.
        request: Feed-specific query parameters, added to the common ones.
    """

    name: str
    record: str
    columns: Mapping[str, str]
    components: str | None = None
    epochs: tuple[str, ...] = ("epoch_s",)
    window_days: int = WINDOW_DAYS
    request: Mapping[str, str] = field(default_factory=dict)

    @property
    def time_column(self) -> str:
        """Name of the event-time column, which holds epoch seconds."""
        return self.epochs[0]

    @property
    def measures(self) -> list[str]:
        """Names of all columns except the event-time column."""
        return [column for column in self.columns if column != self.time_column]


RATING = Feed(
    name="rating",
    record="timestamp: bigint, rating: struct<key: string, value: double>",
    columns={
        "epoch_s": "record.timestamp",
        "rating_key": "record.rating.key",
        "rating_value": "record.rating.value",
    },
)
SURF = Feed(
    name="surf",
    record="""timestamp: bigint, surf: struct<
        min: double, max: double, plus: boolean, humanRelation: string,
        raw: struct<min: double, max: double>>""",
    columns={
        "epoch_s": "record.timestamp",
        "surf_min": "record.surf.min",
        "surf_max": "record.surf.max",
        "surf_plus": "record.surf.plus",
        "human_relation": "record.surf.humanRelation",
        "raw_min": "record.surf.raw.min",
        "raw_max": "record.surf.raw.max",
    },
    request={"units[waveHeight]": "M"},
)
SWELLS = Feed(
    name="swells",
    record="""timestamp: bigint, utcOffset: int, power: double, swells: array<struct<
        height: double, period: double, direction: double, power: double, impact: double>>""",
    columns={
        "epoch_s": "record.timestamp",
        "utc_offset": "record.utcOffset",
        "total_power": "record.power",
        "height_m": "component.height",
        "period_s": "component.period",
        "direction_deg": "component.direction",
        "swell_power": "component.power",
        "impact": "component.impact",
    },
    components="swells",
    request={"units[swellHeight]": "M"},
)
WIND = Feed(
    name="wind",
    record="""timestamp: bigint, speed: double, gust: double, direction: double,
        directionType: string""",
    columns={
        "epoch_s": "record.timestamp",
        "speed": "record.speed",
        "gust": "record.gust",
        "direction_deg": "record.direction",
        "direction_type": "record.directionType",
    },
    request={"units[windSpeed]": "KPH", "corrected": "true"},
)
TIDES = Feed(
    name="tides",
    record="timestamp: bigint, type: string, height: double",
    columns={
        "epoch_s": "record.timestamp",
        "tide_type": "record.type",
        "height_m": "record.height",
    },
    window_days=17,
    request={"units[tideHeight]": "M"},
)
SUNLIGHT = Feed(
    name="sunlight",
    record="midnight: bigint, dawn: bigint, sunrise: bigint, sunset: bigint, dusk: bigint",
    columns={
        "midnight": "record.midnight",
        "dawn": "record.dawn",
        "sunrise": "record.sunrise",
        "sunset": "record.sunset",
        "dusk": "record.dusk",
    },
    epochs=("midnight", "dawn", "sunrise", "sunset", "dusk"),
)

FEEDS = (RATING, SURF, SWELLS, WIND, TIDES, SUNLIGHT)
FEED_NAMES = tuple(feed.name for feed in FEEDS)


def get_feed(name: str) -> Feed:
    """Look up a feed by name, raising ``ValueError`` if it is unknown."""
    if name not in FEED_NAMES:
        raise ValueError(f"unknown feed {name!r}; choose from {', '.join(FEED_NAMES)}")
    return FEEDS[FEED_NAMES.index(name)]
