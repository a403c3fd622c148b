"""Path rules: where a manifest path's clip lives and what its cached WAV is called."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.config import CACHE_ROOT, CLIP_ROOT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_clip_path(path: Column | str, clip_root: str = CLIP_ROOT) -> Column:
    """An absolute manifest path is kept; a relative one goes under ``clip_root``."""
    p = _col(path)
    return F.when(p.startswith("/"), p).otherwise(F.concat(F.lit(clip_root.rstrip("/") + "/"), p))


def clip_uri(path: Column | str, clip_root: str = CLIP_ROOT) -> Column:
    """The ``file:`` URI that a clip listing holds for a manifest path."""
    return F.concat(F.lit("file:"), resolve_clip_path(path, clip_root))


def wav_name(path: Column | str) -> Column:
    """Basename with every ``.mp3`` replaced by ``.wav`` (case-sensitive)."""
    return F.replace(F.substring_index(_col(path), "/", -1), F.lit(".mp3"), F.lit(".wav"))


def cache_uri(path: Column | str, cache_root: str = CACHE_ROOT) -> Column:
    """The ``file:`` URI of the cached WAV for a manifest path."""
    return F.concat(F.lit("file:" + cache_root.rstrip("/") + "/"), wav_name(path))


def basename(uri: Column | str) -> Column:
    return F.substring_index(_col(uri), "/", -1)


def relative_to_root(uri: Column | str, clip_root: str = CLIP_ROOT) -> Column:
    """Strip the ``file:`` scheme and the clip root; outside the root keep the absolute path."""
    u = _col(uri)
    no_scheme = F.when(u.startswith("file:"), F.substring(u, 6, 1 << 30)).otherwise(u)
    root = clip_root.rstrip("/") + "/"
    return F.when(no_scheme.startswith(root), F.substring(no_scheme, len(root) + 1, 1 << 30)).otherwise(no_scheme)
