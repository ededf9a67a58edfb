-- Best finished run per account and model family by the family's criterion.
WITH r AS (
  SELECT *, CASE WHEN algorithm = 'isolation_forest' THEN 'isolation_forest'
                 WHEN algorithm = 'autoencoder' THEN 'autoencoder'
                 WHEN algorithm IN ('seasonal_trend', 'arima') THEN 'forecaster' END AS family
  FROM model_runs WHERE status = 'FINISHED'),
c AS (
  SELECT *, CASE family WHEN 'isolation_forest' THEN abs(metrics['anomaly_rate'] - 0.1)
                        WHEN 'autoencoder' THEN metrics['mean_reconstruction_error']
                        WHEN 'forecaster' THEN metrics['forecast_std'] END AS criterion
  FROM r WHERE family IS NOT NULL)
SELECT account_id, family, arg_min(run_id, (criterion, started_at, run_id)) AS run_id,
       arg_min(algorithm, (criterion, started_at, run_id)) AS algorithm, min(criterion) AS criterion
FROM c WHERE criterion IS NOT NULL GROUP BY account_id, family
