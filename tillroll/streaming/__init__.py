"""Windowed metrics and alerts, each defined once for both streaming and batch inputs."""
