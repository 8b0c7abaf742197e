"""Path parsing and validation: identify station files and extract their station names."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.text import ascii_lower

DEFAULT_PREFIX = "kolkata/"
EXTENSION = ".csv"
STATION_FILE = "station_file"
ENCODED_SUFFIX = "_encoded" + EXTENSION
# Maximum length in bytes of a path component (file system limit) and of a full path (object store limit).
NAME_BYTES, PATH_BYTES = 255, 1024


def normalize_prefix(prefix: str) -> str:
    """Return the prefix with exactly one trailing slash, or an empty string for the root directory."""
    directory = prefix.rstrip("/")
    return f"{directory}/" if directory else ""


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def path_validation_error(path: Column) -> Column:
    """Return the error code for an invalid relative file path (`bad_name` or `too_long`), or null if it is valid."""
    parts = F.split(path, "/")
    has_invalid_name = F.arrays_overlap(parts, F.lit(["", ".", ".."])) | path.contains(
        "\0"
    )
    is_too_long = F.exists(parts, lambda part: F.octet_length(part) > NAME_BYTES) | (
        F.octet_length(path) > PATH_BYTES
    )
    return F.when(has_invalid_name, "bad_name").when(is_too_long, "too_long")


def parent_folders(path: Column) -> Column:
    """Return the paths of a file's ancestor directories, outermost first."""
    parts = F.split(path, "/")
    prefixes = F.transform(
        parts,
        lambda _, depth: F.call_function(
            "substring_index", path, F.lit("/"), depth + 1
        ),
    )
    return F.array_remove(prefixes, path)


def is_top_level_csv(file_name: Column) -> Column:
    """Return whether to ingest a landing file: it is not in a subdirectory and ends in `.csv` (case-insensitive)."""
    return ~file_name.contains("/") & file_name.rlike(r"(?i)\.csv\z")


@dataclass(frozen=True)
class FileNaming:
    """Naming convention for station files: `<prefix><marker><station><stop><anything>.csv`."""

    prefix: str = DEFAULT_PREFIX
    marker: str = "aqi_"
    stop: str = "_kolkata"

    def path(self, file_name: Column) -> Column:
        """Return the bronze path of a delivered file."""
        return F.concat(F.lit(normalize_prefix(self.prefix)), file_name)

    def station(self, path: Column) -> Column:
        """Extract the station: strip the extension and leading marker, then truncate at `stop` unless it comes first."""
        stem = F.regexp_replace(
            base_name(path), rf"^{re.escape(self.marker)}|{re.escape(EXTENSION)}\z", ""
        )
        return F.when(stem.startswith(self.stop), stem).otherwise(
            F.substring_index(stem, self.stop, 1)
        )

    def status(self, path: Column) -> Column:
        """Return `station_file`, or the first reason why the refresh job skips the file."""
        name = base_name(path)
        return (
            F.when(path != self.path(name), "other_folder")
            .when(name.startswith("_") | name.startswith("."), "hidden")
            .when(~name.endswith(EXTENSION), "extension")
            .when(~ascii_lower(name).contains(self.marker.lower()), "no_marker")
            .when(self.station(path) == "", "no_station")
            .otherwise(STATION_FILE)
        )

    def export_name(self, station: Column) -> Column:
        """Build the export file name for a station.

        The refresh job parses the name back to the same station. If that is impossible because the station contains
        `stop` or a character that file systems reject, the station is URL-encoded and the name gets `ENCODED_SUFFIX`.
        """
        is_safe = ~station.contains(self.stop) & ~station.rlike(r"[/\\:\x00-\x1f]")
        encoded = F.replace(
            F.url_encode(station),
            F.lit(self.stop),
            F.lit(f"%{ord(self.stop[0]):X}{self.stop[1:]}"),
        )
        return F.concat(
            F.lit(self.marker),
            F.when(is_safe, station).otherwise(encoded),
            F.lit(self.stop),
            F.when(is_safe, EXTENSION).otherwise(ENCODED_SUFFIX),
        )

    def exported_station(self, path: Column) -> Column:
        """Extract the original station name from an export path. This is the inverse of `export_name`."""
        station = self.station(path)
        return F.when(
            path.endswith(self.stop + ENCODED_SUFFIX), F.url_decode(station)
        ).otherwise(station)
