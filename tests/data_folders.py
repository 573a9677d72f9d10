"""Folders of the tables that the tests read."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def odd_folder() -> str | None:
    for candidate in (os.path.join(DATA_ROOT, "odd"), os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None
