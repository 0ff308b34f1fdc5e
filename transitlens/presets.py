"""Network constants shared by the jobs.

Everything here is a default argument somewhere else, so a different network
can pass its own values.
"""

from __future__ import annotations

# Feed names used in daily file names '<FEED>_<yyyyMMdd>.txt', by mode.
FEED_BY_MODE = {"rail": "RLOC", "light_rail": "LLOC", "ferry": "FLOC", "bus": "BLOC"}
MODE_BY_FEED = {feed: mode for mode, feed in FEED_BY_MODE.items()}

RAIL_FAMILY = ("rail", "light_rail", "ferry")
ALL_MODES = ("rail", "light_rail", "ferry", "bus")

# Display names of the modes.
MODE_NAMES = {"rail": "Trains", "light_rail": "Light Rail", "ferry": "Ferries", "bus": "Buses"}

# Marker of the rail rows that aggregate every card type (case-sensitive substring).
ALL_CARD_TYPES = "All card types"

# Suffixes removed from stop names: every ' Light Rail' for light rail, and
# everything from the first ' Wharf' for ferries.
LIGHT_RAIL_SUFFIX = " Light Rail"
FERRY_SUFFIX = " Wharf"

# Lines whose reported capacity counts only half of the vehicle.
DOUBLED_CAPACITY_LINES = ("M1", "L2", "L3")

# GTFS route type of public bus routes, and the shuttle routes left out of them.
PUBLIC_BUS_ROUTE_TYPE = 700
EXCLUDED_BUS_ROUTES = ("SW1", "SW2", "SW3")

# Bus rows from this depot reporting the lowest band carry no information.
UNKNOWN_DEPOT = "UNKNOWN"
LOWEST_RANGE = "0-20"
UNKNOWN_BUS_TYPE = "Unknown"

# Direction wording shown to riders.
DIRECTION_LABELS = {
    "Up": "Towards City",
    "Inbound": "Towards City",
    "Down": "Away from City",
    "Outbound": "Away from City",
}

# Crowding bands: load / capacity up to each bound, then the last band.
BAND_EMPTY = "grey"
BAND_BOUNDS = ((0.25, "green"), (0.5, "darkorange"), (0.75, "red"))
BAND_FULL = "maroon"
CROWDED_BANDS = ("red", "maroon")

# Target number of points of a downsampled bus load series.
SERIES_MAX_POINTS = 12

# Time formats of the feeds.
FEED_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
FEED_DATE_FORMAT = "yyyy-MM-dd"
FILE_DATE_FORMAT = "yyyyMMdd"

# Largest dimension or delivery table that may be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
