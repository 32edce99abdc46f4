"""A minimal ONNX model, encoded directly as protobuf fields to avoid an exporter dependency."""

import numpy as np

FLOAT, INT64 = 1, 7


def build_summing_network(logits_per_token: list[list[float]]) -> bytes:
    """Build a serialized text classifier that sums fixed per-token logits over unmasked tokens."""
    to_float = _encode_attribute("to", FLOAT)
    no_keepdims = _encode_attribute("keepdims", 0)
    graph = _encode_fields(
        (1, _node("Gather", ["table", "input_ids"], "rows")),
        (1, _node("Cast", ["attention_mask"], "mask", to_float)),
        (1, _node("Unsqueeze", ["mask", "class_axis"], "weights")),
        (1, _node("Mul", ["rows", "weights"], "masked")),
        (1, _node("ReduceSum", ["masked", "token_axis"], "logits", no_keepdims)),
        (2, "summing"),
        (5, _encode_tensor("table", np.array(logits_per_token, "<f4"), FLOAT)),
        (5, _encode_tensor("token_axis", np.array([1], "<i8"), INT64)),
        (5, _encode_tensor("class_axis", np.array([2], "<i8"), INT64)),
        (11, _encode_value_info("input_ids", INT64)),
        (11, _encode_value_info("attention_mask", INT64)),
        (12, _encode_value_info("logits", FLOAT)),
    )
    return _encode_fields((1, 8), (7, graph), (8, _encode_fields((2, 13))))


def _node(op_type: str, inputs: list[str], output: str, *attributes: bytes) -> bytes:
    io_fields = [(1, name) for name in inputs] + [(2, output)]
    return _encode_fields(
        *io_fields, (4, op_type), *[(5, attribute) for attribute in attributes]
    )


def _encode_attribute(name: str, value: int) -> bytes:
    return _encode_fields((1, name), (3, value), (20, 2))


def _encode_tensor(name: str, values: np.ndarray, data_type: int) -> bytes:
    dim_fields = [(1, size) for size in values.shape]
    return _encode_fields(*dim_fields, (2, data_type), (8, name), (9, values.tobytes()))


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_fields(
        (1, name), (2, _encode_fields((1, _encode_fields((1, data_type)))))
    )


def _encode_fields(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
