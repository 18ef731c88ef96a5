"""Training parameters, loaded from configuration files so they can be updated without code changes."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path
from typing import Any

_PACKAGED_CONF = files("farewright") / "conf"
DEFAULT_ENVIRONMENT = "local"

_SECTION = "model_options"


@dataclass(frozen=True)
class Parameters:
    """The test set size (fraction or row count), the train/test split seed and the model's features."""

    test_size: float
    random_state: int
    features: Sequence[str]


def load_parameters(
    conf_dir: str | Path | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    overrides: Mapping[str, Any] | None = None,
) -> Parameters:
    """Merge the packaged defaults, `conf_dir/base`, `conf_dir/<environment>` and `overrides`, in that order.

    Each directory may contain TOML, JSON or YAML `parameters*` files with a `model_options` section, whose
    entries override earlier ones key by key. Only the default environment's directory is optional. Without
    `conf_dir`, the environment is loaded from the packaged configuration.
    """
    conf_root = _PACKAGED_CONF if conf_dir is None else Path(conf_dir)
    required_dir = (
        conf_root if environment == DEFAULT_ENVIRONMENT else conf_root / environment
    )
    if not required_dir.is_dir():
        raise FileNotFoundError(f"There is no configuration folder {required_dir}")
    options = {}
    for folder in (
        _PACKAGED_CONF / "base",
        conf_root / "base",
        conf_root / environment,
    ):
        for file in sorted(folder.iterdir() if folder.is_dir() else (), key=str):
            if file.name.startswith("parameters") and file.suffix in _READERS:
                options.update(
                    (_READERS[file.suffix](file.read_text(encoding="utf-8")) or {}).get(
                        _SECTION, {}
                    )
                )
    return Parameters(**{**options, **(overrides or {})})


def _read_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Parameters in YAML need PyYAML; install it, or use TOML or JSON"
        ) from error
    return yaml.safe_load(text)


_READERS = {
    ".toml": tomllib.loads,
    ".json": json.loads,
    ".yml": _read_yaml,
    ".yaml": _read_yaml,
}
