-- uses: cost_centre_dim
SELECT *, false AS inserted FROM stored_centres
UNION ALL
SELECT *, true FROM cost_centre_dim ANTI JOIN stored_centres USING (cost_centre_code)
