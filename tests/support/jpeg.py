"""Minimal JPEG and PNG encoders and synthetic images for testing code that reads image files."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_DCT = np.cos(np.pi * np.outer(np.arange(8), np.arange(8) + 0.5) / 8) / 2
_DCT[0] /= np.sqrt(2)
_ZIGZAG = sorted(
    range(64), key=lambda i: (i // 8 + i % 8, i // 8 if (i // 8 + i % 8) % 2 else i % 8)
)
_DC_SYMBOLS = list(range(12))
_AC_SYMBOLS = [
    0x00,
    0xF0,
    *(16 * run + size for size in range(1, 11) for run in range(16)),
]


def picture(seed: int, width: int, height: int) -> np.ndarray:
    """Generate a smooth random grayscale image. A given seed produces the same scene at any resolution."""
    rng = np.random.default_rng(seed)
    y = (np.arange(height)[:, None] + 0.5) / height
    x = (np.arange(width) + 0.5) / width
    blobs = zip(
        rng.random(60),
        rng.random(60),
        rng.uniform(0.03, 0.2, 60),
        rng.normal(0, 30, 60),
    )
    return (
        128
        + sum(a * np.exp(-((x - u) ** 2 + (y - v) ** 2) / r**2) for u, v, r, a in blobs)
    ).clip(0, 255)


def segment(marker: int, body: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body


def encode(
    pixels: np.ndarray,
    step: int = 4,
    colour: bool = False,
    progressive: bool = False,
    restart: int = 0,
) -> bytes:
    """Encode grayscale pixels as a JPEG with quantization ``step``.

    ``colour`` adds neutral 4:2:0 chroma. ``progressive`` writes only the first (DC) scan.
    """
    height, width = pixels.shape
    mcu_size = 16 if colour else 8
    padded = np.pad(
        pixels - 128, ((0, -height % mcu_size), (0, -width % mcu_size)), "edge"
    )
    mcu_origins = [
        (y, x) for y in range(0, height, mcu_size) for x in range(0, width, mcu_size)
    ]
    intervals = (
        [mcu_origins[i : i + restart] for i in range(0, len(mcu_origins), restart)]
        if restart
        else [mcu_origins]
    )
    scan = b""
    for interval_index, interval in enumerate(intervals):
        bits, prev_dc = "", 0
        for top, left in interval:
            for y, x in (
                (y, x)
                for y in range(top, top + mcu_size, 8)
                for x in range(left, left + mcu_size, 8)
            ):
                block = (
                    np.rint(_DCT @ padded[y : y + 8, x : x + 8] @ _DCT.T / step)
                    .astype(int)
                    .ravel()[_ZIGZAG]
                )
                bits += _encode_block(
                    [int(block[0]) - prev_dc, *block[1:].tolist()], progressive
                )
                prev_dc = int(block[0])
            bits += 2 * colour * _encode_block([0] * 64, progressive)
        bits += "1" * (-len(bits) % 8)
        scan += (
            bytes([0xFF, 0xD0 + (interval_index - 1) % 8]) if interval_index else b""
        )
        scan += int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\x00")

    frame_components = bytes(
        [3, 1, 0x22, 0, 2, 0x11, 0, 3, 0x11, 0] if colour else [1, 1, 0x11, 0]
    )
    huffman_tables = bytes([0x00, 0, 2, 0, 0, 10, *[0] * 11, *_DC_SYMBOLS])
    huffman_tables += bytes([0x10, 0, 2, *[0] * 6, 160, *[0] * 7, *_AC_SYMBOLS])
    scan_components = bytes([3, 1, 0, 2, 0, 3, 0] if colour else [1, 1, 0])
    return (
        b"\xff\xd8"
        + segment(0xDB, bytes([0, *[step] * 64]))
        + segment(
            0xC2 if progressive else 0xC0,
            struct.pack(">BHH", 8, height, width) + frame_components,
        )
        + segment(0xC4, huffman_tables)
        + segment(0xDD, restart.to_bytes(2))
        + segment(0xDA, scan_components + bytes([0, 0 if progressive else 63, 0]))
        + scan
        + b"\xff\xd9"
    )


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode grayscale pixels as a PNG."""

    def make_chunk(chunk_type: bytes, body: bytes) -> bytes:
        return (
            len(body).to_bytes(4)
            + chunk_type
            + body
            + zlib.crc32(chunk_type + body).to_bytes(4)
        )

    header = struct.pack(">IIBBBBB", *pixels.shape[::-1], 8, 0, 0, 0, 0)
    scanlines = np.insert(pixels.astype(np.uint8), 0, 0, axis=1).tobytes()
    return (
        b"\x89PNG\r\n\x1a\n"
        + make_chunk(b"IHDR", header)
        + make_chunk(b"IDAT", zlib.compress(scanlines))
        + make_chunk(b"IEND", b"")
    )


def _encode_block(coefficients: list[int], dc_only: bool) -> str:
    bits = _huffman_encode(_DC_SYMBOLS, 0, coefficients[0])
    zero_run = 0
    for value in [] if dc_only else coefficients[1:]:
        if value:
            bits += zero_run // 16 * _huffman_encode(
                _AC_SYMBOLS, 15, 0
            ) + _huffman_encode(_AC_SYMBOLS, zero_run % 16, value)
        zero_run = 0 if value else zero_run + 1
    return bits + (_huffman_encode(_AC_SYMBOLS, 0, 0) if zero_run else "")


def _huffman_encode(symbols: list[int], zero_run: int, value: int) -> str:
    """Return the Huffman code for the run/size symbol, followed by the amplitude bits of ``value``.

    The first two symbols of a table have 2-bit codes; the rest have longer codes of equal length.
    """
    size = abs(value).bit_length()
    index = symbols.index(16 * zero_run + size)
    code = (
        f"{index:02b}" if index < 2 else f"1{index - 2:0{len(symbols).bit_length()}b}"
    )
    return code + (
        f"{value if value > 0 else value + 2**size - 1:0{size}b}" if size else ""
    )
