"""Save and load models by name and version."""

from __future__ import annotations

import json
from typing import Any, ClassVar, Protocol, Self, TypeVar
from urllib.parse import quote

from spokeflow.errors import ModelNotFoundError
from spokeflow.storage.files import Location


class Model(Protocol):
    """The interface a model must implement to be stored in the registry."""

    NAME: ClassVar[str]

    def save(self, folder: Location) -> dict[str, Any]:
        """Write large artifacts to ``folder`` and return the remaining parameters as JSON-serializable values."""

    @classmethod
    def load(cls, folder: Location, parameters: dict[str, Any]) -> Self:
        """Restore the model from the artifacts and parameters produced by :meth:`save`."""


M = TypeVar("M", bound=Model)


class ModelRegistry:
    """A versioned model store. Each save creates a numbered folder, and loads use a version's latest complete save."""

    def __init__(self, root: Location):
        self.root = root

    def has(self, model_cls: type[Model], version: str) -> bool:
        """Return whether a model of this class has been saved under ``version``."""
        return self._last_save(model_cls.NAME, version) is not None

    def save(self, model: M, version: str) -> M:
        """Save and return the model, superseding any earlier save of the same version."""
        version_folder = self._saves(model.NAME, version)
        sequence_number = (
            max(
                (int(name.partition("-")[0]) for name in version_folder.names()),
                default=0,
            )
            + 1
        )
        folder = version_folder.new_entry(f"{sequence_number:06d}")
        (folder / "parameters.json").write_text(
            json.dumps(model.save(folder / "files"))
        )
        (folder / "_SUCCESS").write_text()
        return model

    def load(self, model_cls: type[M], version: str) -> M:
        """Load a model using only its persisted state."""
        folder = self._last_save(model_cls.NAME, version)
        if folder is None:
            raise ModelNotFoundError(
                f"no {model_cls.NAME} model was saved as version {version} in {self.root.path}"
            )
        return model_cls.load(
            folder / "files", json.loads((folder / "parameters.json").read_text())
        )

    def _saves(self, name: str, version: str) -> Location:
        return self.root / name / f"version-{quote(version, safe='')}"

    def _last_save(self, name: str, version: str) -> Location | None:
        folder = self._saves(name, version)
        return next(
            (
                folder / entry
                for entry in reversed(folder.names())
                if (folder / entry / "_SUCCESS").exists()
            ),
            None,
        )
