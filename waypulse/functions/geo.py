"""Geospatial distance and coordinate expressions. Angles are in degrees and distances in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypulse.functions.text import format_decimal

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
MEAN_RADIUS_M = 6371008.8

METRES_PER_DEGREE = 111195.0
MAP_LINK_PREFIX = "https://maps.example.com/maps?q="

# Up to this distance, the arc length derived from the chord is within 0.02 mm of the geodesic distance.
_SHORT_ARC_M = 10_000.0
_LONG_ARC_ITERATIONS = 40


def to_ecef(lat: Column | str, lon: Column | str) -> Column:
    """Convert a position on the ellipsoid to Earth-centred, Earth-fixed (ECEF) ``(x, y, z)`` coordinates."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    sin_lat = F.sin(lat_rad)
    prime_vertical_radius = EQUATORIAL_RADIUS_M / F.sqrt(
        1 - ECCENTRICITY_SQUARED * sin_lat * sin_lat
    )
    axis_distance = prime_vertical_radius * F.cos(lat_rad)
    return F.struct(
        (axis_distance * F.cos(lon_rad)).alias("x"),
        (axis_distance * F.sin(lon_rad)).alias("y"),
        (prime_vertical_radius * (1 - ECCENTRICITY_SQUARED) * sin_lat).alias("z"),
    )


def chord_distance_m(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two ECEF points, a lower bound on their surface distance."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def arc_to_chord_m(arc_m: Column) -> Column:
    """Convert a geodesic distance of up to a few kilometres to its chord length.

    Comparing chord lengths requires no iteration and no special handling of the poles or the antimeridian.
    """
    return 2 * MEAN_RADIUS_M * F.sin(arc_m / (2 * MEAN_RADIUS_M))


def geodesic_m(a: str, b: str) -> Column:
    """Return the geodesic distance between two ECEF columns; approximate (1%) only for nearly antipodal points."""
    chord = chord_distance_m(F.col(a), F.col(b))
    short_arc = 2 * MEAN_RADIUS_M * F.asin(chord / (2 * MEAN_RADIUS_M))
    return F.when(chord > _SHORT_ARC_M, F.expr(_vincenty_sql(a, b))).otherwise(
        short_arc
    )


def longitude_difference(lon: Column, origin: Column) -> Column:
    """Return ``lon - origin``, wrapped to the range [-180, 180]."""
    difference = lon - origin
    return difference - 360 * F.rint(difference / 360)


def format_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Format coordinates as ``LAT,LON`` without scientific notation."""
    return F.concat(format_decimal(lat), F.lit(","), format_decimal(lon))


def map_link(
    lat: Column | str, lon: Column | str, prefix: str = MAP_LINK_PREFIX
) -> Column:
    """Build the map service URL for the given coordinates."""
    return F.concat(F.lit(prefix), format_coordinates(lat, lon))


def _let_sql(name: str, body: str, **fields: str) -> str:
    """Build a SQL let-binding that evaluates ``fields`` once and exposes them to ``body`` as the struct ``name``."""
    struct_args = ", ".join(f"'{field}', {value}" for field, value in fields.items())
    return f"transform(array(named_struct({struct_args})), {name} -> {body})[0]"


def _vincenty_sql(a: str, b: str) -> str:
    """Build SQL for Vincenty's inverse formula (1975), using the paper's notation and a fixed number of iterations."""
    f = f"{FLATTENING}D"
    next_state = _let_sql(
        "t",
        f"""named_struct(
            'lambda', u.L + (1 - t.C) * {f} * s.sin_alpha
                * (s.sigma + t.C * sin(s.sigma) * (t.cos_2m + t.C * cos(s.sigma) * (2 * t.cos_2m * t.cos_2m - 1))),
            'sigma', s.sigma, 'sin_alpha', s.sin_alpha, 'cos_2m', t.cos_2m)""",
        cos_2m="cos(s.sigma) - coalesce(try_divide(2 * u.sin1 * u.sin2, 1 - pow(s.sin_alpha, 2)), 0)",
        C=f"{f} / 16 * (1 - pow(s.sin_alpha, 2)) * (4 + {f} * (1 + 3 * pow(s.sin_alpha, 2)))",
    )
    azimuth_args = (
        "u.cos2 * sin(g.lambda), u.cos1 * u.sin2 - u.sin1 * u.cos2 * cos(g.lambda)"
    )
    iteration_step = _let_sql(
        "s",
        next_state,
        sigma=f"atan2(hypot({azimuth_args}), u.sin1 * u.sin2 + u.cos1 * u.cos2 * cos(g.lambda))",
        sin_alpha=f"u.cos1 * sin(atan2({azimuth_args}))",
    )
    k = f"(1 - 2 / (1 + sqrt(1 + (1 - pow(g.sin_alpha, 2)) * {ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)}D)))"
    distance = _let_sql(
        "t",
        f"""{POLAR_RADIUS_M}D * t.A * (g.sigma - t.B * sin(g.sigma) * (g.cos_2m + t.B / 4 * (
            cos(g.sigma) * (2 * pow(g.cos_2m, 2) - 1)
            - t.B / 6 * g.cos_2m * (4 * pow(sin(g.sigma), 2) - 3) * (4 * pow(g.cos_2m, 2) - 3))))""",
        A=f"(1 + pow({k}, 2) / 4) / (1 - {k})",
        B=f"{k} * (1 - 3 * pow({k}, 2) / 8)",
    )
    initial_state = (
        "named_struct('lambda', u.L, 'sigma', 0D, 'sin_alpha', 0D, 'cos_2m', 0D)"
    )
    return _let_sql(
        "u",
        f"aggregate(sequence(1, {_LONG_ARC_ITERATIONS}), {initial_state}, (g, _) -> {iteration_step}, g -> {distance})",
        sin1=f"{a}.z / {POLAR_RADIUS_M}D",
        cos1=f"hypot({a}.x, {a}.y) / {EQUATORIAL_RADIUS_M}D",
        sin2=f"{b}.z / {POLAR_RADIUS_M}D",
        cos2=f"hypot({b}.x, {b}.y) / {EQUATORIAL_RADIUS_M}D",
        L=f"atan2({a}.x * {b}.y - {a}.y * {b}.x, {a}.x * {b}.x + {a}.y * {b}.y)",
    )
