"""File access from Python tasks, where Spark's Hadoop file systems are unavailable."""

from urllib.parse import quote

from pyarrow import fs

from tradepanel.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path (not percent-encoded)."""
    scheme, _, path = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )
