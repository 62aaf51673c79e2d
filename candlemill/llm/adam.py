"""Adam optimizer for the small models trained on bounded samples."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer that updates ``parameters`` in place. See Kingma and Ba, "Adam" (2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        param_states = zip(self.parameters, gradients, self.means, self.squares)
        for param, gradient, first_moment, second_moment in param_states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-10)
