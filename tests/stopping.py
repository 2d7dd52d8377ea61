"""Inject a job failure after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from querytoll.sources.files import Folder


@contextmanager
def stopped_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to the table directory named `table`, then fail the next and expect the job to raise."""
    original_create_text = Folder.create_text
    original_move = Folder.move
    attempts = count()

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/{table}")
            and name.startswith("versions/")
            and next(attempts) == after
        ):
            raise OSError("made-up outage")
        original_create_text(folder, name, text)

    def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if new_name == table and next(attempts) == after:
            raise OSError("made-up outage")
        original_move(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        patch.setattr(Folder, "move", move_or_fail)
        yield
