"""All-or-nothing file replacement within a directory, backed by a commit log.

A writer stages its new files, then publishes a commit record under the next available version. That single
rename is the commit point. Applying a commit only moves uniquely named files, so it is idempotent, and the
next caller completes any commit that an interrupted writer left partially applied.
"""

import json
import uuid
from collections.abc import Collection, Iterator

from py4j.protocol import Py4JJavaError

from lakeferry.sources.files import Folder

# File systems on which only one of several concurrent writers can rename a directory to the same name.
ATOMIC_RENAME_SCHEMES = frozenset(
    {"file", "hdfs", "webhdfs", "swebhdfs", "viewfs", "abfs", "abfss", "ofs"}
)

_STAGED = "_staged"
_SWAPS = "_swaps"
_REPLACED = "_replaced"


class FileCommitLog:
    """A commit log for the `<partition>/<name>` files under `root`, with consecutive versions starting at 1.

    Replaced files are retained under `_replaced` so that a commit can be rolled back manually.
    """

    def __init__(self, root: Folder):
        self._root = root
        self._settled = 0

    def new_stage(self) -> str:
        """Return a relative staging path for new files, hidden from readers."""
        return f"{_STAGED}/{uuid.uuid4().hex}"

    def settle(self) -> int:
        """Ensure that the latest commit has been applied and return its version."""
        version, step = self._settled, 1
        while step:
            version_exists = self._root.exists(f"{_SWAPS}/{version + step}")
            version, step = (
                (version + step, 2 * step) if version_exists else (version, step // 2)
            )
        if version > self._settled and not self._root.exists(
            f"{_SWAPS}/{version}/done"
        ):
            self._carry_out(version)
        self._settled = version
        return version

    def swap(
        self, base_version: int, old_files: Collection[str], staging_path: str
    ) -> bool:
        """Replace `old_files` with the staged files. Return False if another commit has followed `base_version`."""
        record = {
            "old": sorted(old_files),
            "stage": staging_path,
            "new": list(self._additions(staging_path)),
        }
        committed = put_if_absent(self._root, f"{_SWAPS}/{base_version + 1}", record)
        self.settle()
        return committed

    def _additions(self, staging_path: str) -> Iterator[str]:
        """Yield the paths to move out of `staging_path`. A new partition is moved with a single directory rename."""
        for staged_partition in self._root.glob(f"{staging_path}/*=*"):
            partition = staged_partition.removeprefix(f"{staging_path}/")
            if self._root.exists(partition):
                yield from (
                    path.removeprefix(f"{staging_path}/")
                    for path in self._root.glob(f"{staged_partition}/*.parquet")
                )
            else:
                yield partition

    def _carry_out(self, version: int) -> None:
        commit = published(self._root, f"{_SWAPS}/{version}")
        moves = {
            path: f"{_REPLACED}/{version}/{path.replace('/', '.')}"
            for path in commit["old"]
        }
        moves |= {f"{commit['stage']}/{path}": path for path in commit["new"]}
        for parent_dir in {
            destination.rpartition("/")[0] for destination in moves.values()
        }:
            self._root.make_folder(parent_dir)
        for source, destination in moves.items():
            self._move(source, destination)
        self._root.make_folder(f"{_SWAPS}/{version}/done")

    def _move(self, source: str, destination: str) -> None:
        """Move `source` to `destination`, ignoring a failure if another process has already moved it."""
        cause = None
        try:
            if self._root.rename(source, destination):
                return
        except Py4JJavaError as error:
            cause = error
        if self._root.exists(source):
            raise OSError(
                f"Could not move {source} to {destination} in {self._root.path}"
            ) from cause


def put_if_absent(root: Folder, key: str, record: dict) -> bool:
    """Store `record` under `key` unless it already exists. Exactly one concurrent writer succeeds."""
    if root.exists(key):
        return False
    temp_path = f"{_STAGED}/{uuid.uuid4().hex}"
    root.write_text(
        f"{temp_path}/record.json", json.dumps(record | {"draft": temp_path})
    )
    root.make_folder(key.rpartition("/")[0])
    root.rename(temp_path, key)
    return published(root, key)["draft"] == temp_path


def published(root: Folder, key: str) -> dict:
    return json.loads(root.read_text(f"{key}/record.json"))
