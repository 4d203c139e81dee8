"""Adapters for the neural networks that callers supply to the embedding operators.

A network is any picklable callable that takes a ``batch x 3 x side x side`` array and returns either an array
with one row per image, or a mapping containing a class token, patch tokens or both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

NetworkOutput = np.ndarray | Mapping[str, np.ndarray]
Network = Callable[[np.ndarray], NetworkOutput]

# The output names of DINOv2-style vision transformers.
CLASS_TOKEN = "x_norm_clstoken"
PATCH_TOKENS = "x_norm_patchtokens"


def embedding(output: NetworkOutput) -> np.ndarray:
    """Return one embedding per image: the class token if present, else the mean patch token. Arrays are flattened."""
    if isinstance(output, np.ndarray):
        return output.reshape(len(output), -1)
    if isinstance(output, Mapping) and CLASS_TOKEN in output:
        return output[CLASS_TOKEN]
    return mean_token(output)


def mean_token(output: NetworkOutput) -> np.ndarray:
    """Mean-pool the patch tokens of each image."""
    if not (isinstance(output, Mapping) and PATCH_TOKENS in output):
        raise ValueError(
            f"The network's output ({type(output).__name__}) holds no usable tokens"
        )
    return output[PATCH_TOKENS].mean(axis=1)


@dataclass(frozen=True)
class ConvolutionalNetwork:
    """A CNN of unpadded ``(kernels, bias, stride)`` layers with ReLU activations and global average pooling."""

    layers: tuple[tuple[np.ndarray, np.ndarray, int], ...]

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        for kernels, bias, stride in self.layers:
            batch = np.maximum(_convolve(batch, kernels, stride) + bias, 0).transpose(
                0, 3, 1, 2
            )
        return batch.mean(axis=(2, 3))


@dataclass(frozen=True)
class PatchNetwork:
    """A network that sums patch and positional embeddings and attention-pools the tokens into a class token."""

    patch: np.ndarray
    place: np.ndarray
    probe: np.ndarray

    def __call__(self, batch: np.ndarray) -> dict[str, np.ndarray]:
        patch_embeddings = _convolve(batch, self.patch, stride=self.patch.shape[-1])
        patch_embeddings = patch_embeddings.reshape(len(batch), -1, len(self.probe))
        tokens = np.tanh(patch_embeddings + self.place[: patch_embeddings.shape[1]])
        scores = tokens @ self.probe
        attention = np.exp(scores - scores.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        return {
            CLASS_TOKEN: np.einsum("nt,ntd->nd", attention, tokens),
            PATCH_TOKENS: tokens,
        }


@dataclass
class OnnxNetwork:
    """A pretrained network, such as a headless ResNet-50, loaded from serialised ONNX bytes."""

    model: bytes
    providers: tuple[str, ...] = ("CPUExecutionProvider",)

    def __call__(self, batch: np.ndarray) -> NetworkOutput:
        names = [output.name for output in self._session.get_outputs()]
        values = self._session.run(names, {self._session.get_inputs()[0].name: batch})
        return (
            values[0]
            if len(names) == 1 and names != [PATCH_TOKENS]
            else dict(zip(names, values))
        )

    def __reduce__(self):
        return OnnxNetwork, (self.model, self.providers)

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model, options, providers=list(self.providers)
        )


def _convolve(batch: np.ndarray, kernels: np.ndarray, stride: int) -> np.ndarray:
    """Convolve a batch with ``kernels[output, input, row, column]``. The result is channels-last (NHWC)."""
    windows = sliding_window_view(batch, kernels.shape[2:], axis=(2, 3))[
        :, :, ::stride, ::stride
    ]
    return np.stack(
        [
            np.tensordot(image_windows, kernels, axes=((0, 3, 4), (1, 2, 3)))
            for image_windows in windows
        ]
    )
