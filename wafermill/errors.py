"""Errors a load raises before it writes anything."""


class ProjectNotFoundError(Exception):
    """The project name given to a load matches no registered project."""

    def __init__(self, project_name: str):
        super().__init__(f"project not found: {project_name!r}")
        self.project_name = project_name


class IllegalFileFormatError(Exception):
    """The file is empty or its header lacks a required column."""

    def __init__(self, message: str, missing: str | None = None):
        super().__init__(message)
        self.missing = missing
