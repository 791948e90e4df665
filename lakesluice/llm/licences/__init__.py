"""Licence family detection using a paragraph classifier, confirmed by template matching."""

from lakesluice.llm.licences.scan import scan_licences
from lakesluice.llm.licences.training import train_licence_model

__all__ = ["scan_licences", "train_licence_model"]
