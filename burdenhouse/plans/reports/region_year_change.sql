-- uses: region_yearly_deaths
SELECT this.*, (this.deaths - before.deaths)::DECIMAL(26, 2) AS change,
       100 * change / nullif(before.deaths, 0) AS change_percent,
       (SELECT avg(deaths) FROM region_yearly_deaths AS near
        WHERE near.region_id = this.region_id AND near.pair = this.pair
          AND near.year BETWEEN this.year - 2 AND this.year) AS three_year_mean
FROM region_yearly_deaths AS this
LEFT JOIN region_yearly_deaths AS before
    ON before.region_id = this.region_id AND before.pair = this.pair AND before.year = this.year - 1
