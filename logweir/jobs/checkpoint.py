"""Track the progress of an unfinished run in a small checkpoint file that is replaced atomically."""

import json
import logging
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError

from logweir.operators.checked_log import LineCounts
from logweir.sources.log_input import START, Position
from logweir.storage.files import OwnedPath, SharedPath

logger = logging.getLogger(__name__)


class Wave(NamedTuple):
    """End position, line counts and duration of an input chunk loaded in a single step."""

    file_id: int
    line_number: int
    parsed: int
    malformed: int
    seconds: float

    @property
    def speed(self) -> float:
        """Throughput in records per second."""
        return self.parsed / self.seconds


@dataclass(frozen=True)
class Checkpoint:
    """Saved progress of a run.

    ``signature`` identifies the input and settings. ``store_version`` is the record store version being loaded.
    """

    run_id: str
    signature: str
    created_at: str
    updated_at: str = ""
    attempts: int = 0
    store_version: str = ""
    last_batch_id: int = 0
    last_file_id: int = START.file_id
    last_line_number: int = START.line_number
    total_parsed: int = 0
    total_malformed: int = 0

    @property
    def position(self) -> Position:
        return Position(self.last_file_id, self.last_line_number)

    @property
    def counts(self) -> LineCounts:
        return LineCounts(self.total_parsed, self.total_malformed)


class CheckpointFile:
    """Checkpoint storage for a single run ID."""

    def __init__(self, folder: SharedPath, run_id: str):
        self.path = folder / f"{quote(run_id, safe='')}.json"
        self._run_id = run_id
        self._written: OwnedPath | None = None

    def read(self) -> Checkpoint | None:
        """Return the latest checkpoint, or None if it is missing or unreadable."""
        if not self.path.exists():
            return None
        try:
            return Checkpoint(**json.loads(self.path.read_text()))
        except (ValueError, TypeError, Py4JJavaError) as error:
            logger.warning("cannot read the checkpoint %s: %s", self.path, error)
            return None

    def begin_attempt(self, signature: str, now: datetime) -> Checkpoint:
        """Increment the attempt count. Raise ValueError before writing if the input or settings have changed."""
        checkpoint = self.read() or Checkpoint(self._run_id, signature, now.isoformat())
        if checkpoint.signature != signature:
            raise ValueError(
                f"run {self._run_id} was begun with other input or settings and cannot go on with these"
            )
        return self.save(replace(checkpoint, attempts=checkpoint.attempts + 1))

    def save(self, checkpoint: Checkpoint) -> Checkpoint:
        updated_checkpoint = replace(
            checkpoint, updated_at=datetime.now(UTC).isoformat()
        )
        self._written = self.path.write_text(json.dumps(asdict(updated_checkpoint)))
        return updated_checkpoint

    def remove(self) -> None:
        """Delete the checkpoint last saved by this instance."""
        if self._written:
            self._written.remove()
