"""Store the settings a stream's state depends on in its checkpoint, and validate them on restart.

Spark silently resumes a checkpoint with a different window size. Previously open windows then overlap the new ones, so
payments are lost or counted in the wrong window. Each stream therefore records these settings on its first run, and
later runs must match them. Records are numbered and immutable, which provides a history of intentional changes.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from railwatch.sources.folders import Folder

_RECORD_GLOB = f"{'[0-9]' * 6}.json"


class CheckpointMismatch(ValueError):
    """Raised when a checkpoint is incompatible with the job. Nothing has been modified."""


class Checkpoint:
    """A streaming query's checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)
        self._records = self._folder / "settings"

    def started_batch(self) -> int | None:
        """Return the ID of the last started micro-batch, or None."""
        return self._last_batch("offsets")

    def finished_batch(self) -> int | None:
        """Return the ID of the last micro-batch committed to all outputs, or None."""
        return self._last_batch("commits")

    def _last_batch(self, log_dir: str) -> int | None:
        return max(
            (
                int(name)
                for name in (self._folder / log_dir).find("[0-9]*")
                if name.isdigit()
            ),
            default=None,
        )

    def settings(self) -> dict | None:
        """Return the current settings, or None if none are recorded."""
        records = self._records.find(_RECORD_GLOB)
        return (
            json.loads((self._records / records[-1]).read_text()) if records else None
        )

    def record(self, settings: Mapping[str, object]) -> None:
        """Save ``settings`` as the current version. The caller must ensure the saved state is compatible."""
        (
            self._records / f"{len(self._records.find(_RECORD_GLOB)):06d}.json"
        ).write_text(json.dumps(dict(settings)))

    def hold_to(self, settings: Mapping[str, object], adopt: bool = False) -> None:
        """Record ``settings`` in a new checkpoint, or raise ``CheckpointMismatch`` if the saved settings differ.

        A checkpoint with progress but no recorded settings comes from an earlier version, whose state may be
        incompatible. It is rejected unless ``adopt`` is set.
        """
        saved = self.settings()
        if saved is None:
            if not adopt and self.started_batch() is not None:
                raise CheckpointMismatch(
                    f"the checkpoint {self.path} does not say which settings it was made with. Start a new one, or"
                    f" adopt it if version 0.2 made it with these: {json.dumps(dict(settings))}"
                )
            self.record(settings)
        elif changed := [
            name
            for name in {**saved, **settings}
            if saved.get(name) != settings.get(name)
        ]:
            details = "; ".join(
                f"{name} is {saved.get(name)!r}, not {settings.get(name)!r}"
                for name in changed
            )
            raise CheckpointMismatch(
                f"the checkpoint {self.path} was made with other settings: {details}. Restart with those, switch the"
                " job over explicitly, or start a new checkpoint."
            )
