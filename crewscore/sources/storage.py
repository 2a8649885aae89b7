"""Access shared storage through PyArrow. The module is pickled by value so that it also works on executors."""

import re
import sys

from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    fs, base_path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, base_path.rstrip("/") + path


def list_file_sizes(folder: str) -> dict[str, int]:
    """Return the sizes of a folder's top-level files, including hidden and empty ones, sorted by file name."""
    fs, path = resolve_filesystem(folder)
    return dict(
        sorted(
            (info.base_name, info.size)
            for info in fs.get_file_info(FileSelector(path))
            if info.is_file
        )
    )
