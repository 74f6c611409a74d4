"""Column names, keys and constants shared by every job."""

from __future__ import annotations

# Raw capture log fields, in the order the capture program writes them.
RAW_FIELDS = ["timestamp", "session_id", "repeat_id", "distance_mm", "target_id",
              "current_uA", "sample_index", "ambient", "R", "G", "B", "total"]

# Names the capture program writes in a (normally disabled) header line.
HEADER_TARGET = "target_id"
HEADER_CURRENT = "led_current_uA"

CHANNELS = ["R", "G", "B"]
MEASURED = ["ambient", "R", "G", "B"]

# A batch: one target at one distance and LED current within a repeat of a session.
BATCH_KEY = ["session_id", "repeat_id", "target_id", "distance_mm", "current_uA"]
# An experimental condition, pooled over sessions and repeats.
CONDITION = ["target_id", "distance_mm", "current_uA"]

READING_COLUMNS = ["event_time", "session_id", "repeat_id", "distance_mm", "target_id",
                   "current_uA", "sample_index", "ambient", "R", "G", "B", "total"]

# Channel pairs used for ratios and log ratios, in this order.
PAIRS = [("R", "G"), ("R", "B"), ("G", "B")]

# Small constant added inside logs and denominators.
EPS = 1e-9

# Rejection reasons for raw log rows, in the order they are tested.
REJECT_REASONS = ["header", "missing_label", "missing_value", "non_physical"]

# Colour classes the archived model outputs carry, in alphabetical order.
SCORE_CLASSES = ["black", "blue", "orange", "yellow"]

# Top of the 14-bit ADC range: a lit channel at or above this count is clipped.
SATURATION_COUNT = 16382.5

# LED drive: an 8-bit code scales a 10 mA full-scale current; one code step is
# 10000 / 255 = 39.2157 uA as the capture program rounds it.
CURRENT_STEP_UA = 39.2157
FULL_SCALE_UA = 10000.0
