"""Multiple-instance learning with a noisy-OR model: a bag is positive unless all of its instances are negative.

An instance's score is the logistic function of its summed feature weights. Computations use *hazards*, the negative
log-probability of being negative, because hazards are additive over the instances of a bag.
"""

from typing import NamedTuple

import numpy as np

# Baseline log-odds of an instance. Its hazard is subtracted so that bag length alone does not raise the score.
BIAS = -7.0
# Feature selection evaluates each feature on its own at each of these probabilities of making an instance positive.
TRIAL_PROBABILITIES = np.array([0.1, 0.3, 0.6, 0.95])
# During selection, a positive bag counts once per instance containing the feature, up to this limit.
MAX_REPEATS = 3
# Each weight has a Gaussian prior with mean PRIOR_WEIGHT times the feature's best trial probability.
PRIOR_WEIGHT, PRIOR_PRECISION = 2.5, 0.5
STEPS, STEP_SIZE = 150, 0.2


class Bags(NamedTuple):
    """Sparse bags: `instance` and `feature` indices per hit, each instance's bag index (`owner`) and the bag `count`."""

    instance: np.ndarray
    feature: np.ndarray
    owner: np.ndarray
    count: int

    def only(self, feature_mask: np.ndarray) -> "Bags":
        """Filter the hits to the features in `feature_mask`, reindexing features and instances."""
        hit_mask = feature_mask[self.feature]
        used_instances, instance_indices = np.unique(
            self.instance[hit_mask], return_inverse=True
        )
        return Bags(
            instance_indices,
            (np.cumsum(feature_mask) - 1)[self.feature[hit_mask]],
            self.owner[used_instances],
            self.count,
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return BIAS + np.bincount(self.instance, weights[self.feature], len(self.owner))

    def hazards(self, logits: np.ndarray, leak: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-instance and per-bag hazards. `leak` is the hazard of a bag with no hits."""
        instance_hazards = np.logaddexp(0, logits) - np.logaddexp(0, BIAS)
        return instance_hazards, leak + np.bincount(
            self.owner, instance_hazards, self.count
        )


def fit(
    bags: Bags, is_positive: np.ndarray, n_features: int, price: float
) -> tuple[np.ndarray, float]:
    """Fit the model by forward selection and return the feature weights (mostly zero) and the leak.

    A feature is selected once its log-likelihood gain reaches `price`, and all selected features are refitted jointly.
    Refitting lowers the leak, so bags that are still unexplained give stronger evidence for their own features.
    """
    positive_rate = (is_positive.sum() + 0.5) / (bags.count + 1)
    weights = np.zeros(n_features)
    priors = np.zeros(n_features)
    leak = -np.log1p(-positive_rate)
    pair_keys, hit_counts = np.unique(
        bags.feature * bags.count + bags.owner[bags.instance], return_counts=True
    )
    feature_ids, bag_ids = np.divmod(pair_keys, bags.count)
    sample_weights = np.where(
        is_positive[bag_ids], np.minimum(hit_counts, MAX_REPEATS), 1
    )
    while True:
        hazards = bags.hazards(bags.logits(weights), leak)[1][bag_ids]
        gains = []
        for probability in TRIAL_PROBABILITIES:
            gain = _losses(hazards, is_positive[bag_ids]) - _losses(
                hazards - hit_counts * np.log1p(-probability), is_positive[bag_ids]
            )
            gains.append(np.bincount(feature_ids, sample_weights * gain, n_features))
        is_new = (np.max(gains, axis=0) >= price) & (priors == 0)
        if not is_new.any():
            return weights, float(leak)
        weights[is_new] = priors[is_new] = (
            PRIOR_WEIGHT * TRIAL_PROBABILITIES[np.argmax(gains, axis=0)[is_new]]
        )
        selected = priors > 0
        params = _optimize_adam(
            bags.only(selected),
            is_positive,
            priors[selected],
            np.append(weights[selected], np.log(leak)),
        )
        weights[selected], leak = params[:-1], np.exp(params[-1])


def objective(
    bags: Bags, is_positive: np.ndarray, priors: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-posterior and its gradient at `params`, the weights followed by the log of the leak."""
    weights, leak = params[:-1], np.exp(params[-1])
    logits = bags.logits(weights)
    _, hazards = bags.hazards(logits, leak)
    # A pseudo-count of half a positive bag with no hits keeps the leak above zero.
    prior_loss = (
        PRIOR_PRECISION * ((weights - priors) ** 2).sum() - np.log(-np.expm1(-leak))
    ) / 2
    bag_grad = np.where(is_positive, np.exp(-hazards) / np.expm1(-hazards), 1.0)
    instance_grad = bag_grad[bags.owner] / (1 + np.exp(-logits))
    weight_grad = np.bincount(bags.feature, instance_grad[bags.instance], len(weights))
    weight_grad += PRIOR_PRECISION * (weights - priors)
    return _losses(hazards, is_positive).sum() + prior_loss, np.append(
        weight_grad, leak * (bag_grad.sum() - 0.5 / np.expm1(leak))
    )


def _losses(hazards: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    return np.where(is_positive, -np.log(-np.expm1(-hazards)), hazards)


def _optimize_adam(
    bags: Bags, is_positive: np.ndarray, priors: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Minimize the objective with Adam, clipping the weights to be non-negative."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, STEPS + 1):
        _, gradient = objective(bags, is_positive, priors, params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        params = params - STEP_SIZE * min(1.0, 4 * (1 - step / STEPS)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params
