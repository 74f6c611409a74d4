"""Binary serial frames: single readings and raw ADC waveforms.

Frames are decoded with built-in binary and arithmetic functions, so decoding
stays inside whole-stage codegen:

* a reading frame is 17 bytes, four little-endian IEEE float32 values
  (ambient, R, G, B) and a final 0x0A;
* a waveform frame is a little-endian uint16 count ``n``, ``n`` little-endian
  int16 samples and a final 0x0A (``2n + 3`` bytes).  0x0A may occur inside
  the samples, so frames are cut by length, never split on newlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_FRAME_BYTES = 17
TERMINATOR_HEX = "0A"
READING_VALUES = ["ambient", "R", "G", "B"]


def byte_at(hex_payload: Column, pos: Column | int) -> Column:
    """Unsigned byte at 0-based ``pos`` of a payload given as upper-case hex text."""
    start = (F.lit(pos) if isinstance(pos, int) else pos) * 2 + 1
    return F.conv(F.substring(hex_payload, start, 2), 16, 10).cast("int")


def uint16_le(hex_payload: Column, pos) -> Column:
    return byte_at(hex_payload, pos) + byte_at(hex_payload, pos + 1) * 256


def int16_le(hex_payload: Column, pos) -> Column:
    u = uint16_le(hex_payload, pos)
    return F.when(u >= 32768, u - 65536).otherwise(u)


def float32_le(hex_payload: Column, pos: int) -> tuple[Column, Column]:
    """(value, finite flag) of the little-endian float32 at byte ``pos``.

    The value is rebuilt from sign, exponent and mantissa, which is exact when
    widened to double.  An exponent of 255 (infinity or NaN) gives NULL.
    """
    b = [byte_at(hex_payload, pos + i).cast("bigint") for i in range(4)]
    bits = b[0] + b[1] * 256 + b[2] * 65536 + b[3] * 16777216
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(255)
    mantissa = bits.bitwiseAND(0x7FFFFF).cast("double")
    normal = (F.lit(1.0) + mantissa / F.lit(8388608.0)) * F.pow(F.lit(2.0), exponent - 127)
    subnormal = mantissa * F.pow(F.lit(2.0), F.lit(-149))
    value = sign * F.when(exponent == 0, subnormal).otherwise(normal)
    finite = exponent != 255
    return F.when(finite, value), finite


def decode_reading_frames(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode 17-byte replies into ambient, R, G, B with a reason for bad frames.

    ``reason`` is NULL for a good frame, ``bad_length``, ``bad_terminator``, or
    ``non_finite`` for a well-formed frame holding NaN or infinity (only that
    channel is NULL).  Other columns of ``frames`` pass through.
    """
    h = F.hex(F.col(payload))
    length = F.length(F.col(payload))
    well_formed = (length == READING_FRAME_BYTES) & (
        F.substring(h, 2 * READING_FRAME_BYTES - 1, 2) == TERMINATOR_HEX)
    decoded = {name: float32_le(h, 4 * i) for i, name in enumerate(READING_VALUES)}
    all_finite = None
    for _, finite in decoded.values():
        all_finite = finite if all_finite is None else all_finite & finite
    reason = (F.when(length != READING_FRAME_BYTES, "bad_length")
              .when(~well_formed, "bad_terminator")
              .when(~all_finite, "non_finite"))
    keep = [c for c in frames.columns if c != payload]
    out = frames.select(*keep, *[F.when(well_formed, v).alias(n)
                                 for n, (v, _) in decoded.items()], reason.alias("reason"))
    return out.withColumn("total", F.col("R") + F.col("G") + F.col("B"))


def waveform_check(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Declared count, byte length and status of each waveform frame.

    ``status`` is ``ok`` when the length is ``2 * declared + 3`` and the last byte
    is 0x0A, ``bad_length`` when the length differs (or cannot hold a count),
    else ``bad_terminator``.
    """
    h = F.hex(F.col(payload))
    length = F.length(F.col(payload))
    declared = F.when(length >= 2, uint16_le(h, 0))
    last = F.substring(h, length * 2 - 1, 2)
    status = (F.when(declared.isNull() | (length != declared * 2 + 3), "bad_length")
              .when(last != TERMINATOR_HEX, "bad_terminator").otherwise("ok"))
    keep = [c for c in frames.columns if c != payload]
    return frames.select(*keep, declared.alias("declared"), length.alias("bytes"),
                         status.alias("status"), h.alias("_hex"))


def _sample_words(frames: DataFrame, payload: str) -> DataFrame:
    """Valid frames with their samples as 4-hex-digit words, cut by one regex pass."""
    checked = waveform_check(frames, payload).filter(F.col("status") == "ok")
    n = F.col("declared")
    body = F.substring(F.col("_hex"), 5, n * 4)
    words = F.slice(F.split(F.regexp_replace(body, "(.{4})", "$1,"), ","), 1, n)
    return checked.withColumn("_words", F.when(n > 0, words)).drop("_hex")


def _word_to_int16(word: Column) -> Column:
    # Little-endian: the second byte of the word is the high byte.
    u = F.conv(F.concat(F.substring(word, 3, 2), F.substring(word, 1, 2)), 16, 10).cast("int")
    return F.when(u >= 32768, u - 65536).otherwise(u)


def decode_waveforms(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per ADC sample of every valid waveform frame.

    The sample bytes are split into words natively and exploded as short strings,
    so the integer arithmetic runs in generated code, not per-element lambdas.
    """
    words = _sample_words(frames, payload)
    out = words.select("capture_id", F.posexplode("_words").alias("sample_index", "_w"))
    return out.select("capture_id", F.col("sample_index").cast("int"),
                      _word_to_int16(F.col("_w")).alias("adc"))


def waveform_stats(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Per valid capture with samples: count, mean, sample spread, min and max.

    All samples of a capture come from one frame row, so the partial aggregate
    reduces each capture to one row before the (small) shuffle.
    """
    words = _sample_words(frames, payload)
    out = words.select("capture_id", "received_at", F.explode("_words").alias("_w"))
    out = out.withColumn("adc", _word_to_int16(F.col("_w")))
    return out.groupBy("capture_id", "received_at").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.avg("adc").alias("mean_adc"),
        F.stddev_samp("adc").alias("std_adc"), F.min("adc").alias("min_adc"),
        F.max("adc").alias("max_adc"))


def invalid_waveforms(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Frames that fail the length or terminator check, with the reason."""
    return (waveform_check(frames, payload).filter(F.col("status") != "ok")
            .select("capture_id", "declared", "bytes", F.col("status").alias("reason")))
