"""Sources and sinks: the capture log, frames, dumps, captures and model bundles."""
