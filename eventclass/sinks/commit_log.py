"""Atomically commit output directories without renames or deletes."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from eventclass.runtime.storage import list_child_names, create_marker, join_uri

_MARKERS_PER_PAGE = 100


@dataclass(frozen=True)
class VersionFolder:
    """The output directory of one write attempt. ``label`` is the idempotency key and is stable across retries."""

    label: str
    uri: str

    @property
    def name(self) -> str:
        """The directory name: the label plus a suffix unique to this attempt."""
        return self.uri.rpartition("/")[2]


class CommitLog:
    """A log that commits directories under ``versions/`` by creating empty marker files under ``commits/``.

    An interrupted write leaves an uncommitted directory that readers ignore. The protocol uses only operations that
    object stores support. It allows one writer at a time and any number of concurrent readers.

    Markers are grouped into numbered pages. Full pages are immutable and cached after the first listing, so commits
    and lookups do not slow down in a long-running stream. Logs with different ``marker_dir`` values can track
    different states for the same version directories.
    """

    def __init__(self, spark: SparkSession, uri: str, marker_dir: str = "commits"):
        self._spark = spark
        self._versions = join_uri(uri, "versions")
        self._commits = join_uri(uri, marker_dir)
        self._full_pages: dict[int, list[VersionFolder]] = {}
        self._by_label: dict[str, VersionFolder] = {}

    def new_folder(self, label: str) -> VersionFolder:
        """Return a unique directory for a new write attempt."""
        if (
            not label
            or label[0] in "._"
            or any(character in label for character in "/:=")
        ):
            raise ValueError(f"{label!r} cannot be part of a folder name")
        return self._folder(f"{label}-{uuid.uuid4().hex[:12]}")

    def commit(self, folder: VersionFolder) -> None:
        """Commit a fully written directory as the latest version."""
        page_no, page = self._open_page()
        create_marker(
            self._spark,
            join_uri(self._page_uri(page_no), f"{len(page):03d}-{folder.name}"),
        )

    def folders(self, start: int = 0) -> list[VersionFolder]:
        """Return the committed directories from index ``start`` onward, oldest first."""
        open_page_no, open_page = self._open_page()
        first_page_no = min(start // _MARKERS_PER_PAGE, open_page_no)
        pages = [
            *(
                self._full_pages[page_no]
                for page_no in range(first_page_no, open_page_no)
            ),
            open_page,
        ]
        return [folder for page in pages for folder in page][
            start - first_page_no * _MARKERS_PER_PAGE :
        ]

    def count(self) -> int:
        """Return the number of commits."""
        page_no, page = self._open_page()
        return page_no * _MARKERS_PER_PAGE + len(page)

    def find(self, label: str) -> VersionFolder | None:
        """Return the committed directory for ``label``, or ``None`` if there is none."""
        _, page = self._open_page()
        return self._by_label.get(label) or next(
            (folder for folder in page if folder.label == label), None
        )

    def _page_uri(self, page_no: int) -> str:
        return join_uri(self._commits, f"{page_no:08d}")

    def _open_page(self) -> tuple[int, list[VersionFolder]]:
        """Return the index and entries of the first page that is not full, caching the full pages before it."""
        page_no = len(self._full_pages)
        while True:
            markers = list_child_names(self._spark, self._page_uri(page_no))
            page = [self._folder(marker.partition("-")[2]) for marker in markers]
            if len(page) < _MARKERS_PER_PAGE:
                return page_no, page
            for folder in page:
                self._by_label.setdefault(folder.label, folder)
            self._full_pages[page_no] = page
            page_no += 1

    def _folder(self, name: str) -> VersionFolder:
        return VersionFolder(
            label=name.rpartition("-")[0], uri=join_uri(self._versions, name)
        )
