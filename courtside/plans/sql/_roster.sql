roster_clean AS (
  SELECT id, name, hand, (CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END) AS height,
    (CASE WHEN CAST(first_in AS VARCHAR) = 'nan' THEN NULL ELSE first_in END) AS first_in, (CASE WHEN CAST(first_won AS VARCHAR) = 'nan' THEN NULL ELSE first_won END) AS first_won,
    (CASE WHEN CAST(second_won AS VARCHAR) = 'nan' THEN NULL ELSE second_won END) AS second_won, (CASE WHEN CAST(avg_ace AS VARCHAR) = 'nan' THEN NULL ELSE avg_ace END) AS avg_ace,
    (CASE WHEN CAST(avg_df AS VARCHAR) = 'nan' THEN NULL ELSE avg_df END) AS avg_df, (CASE WHEN CAST(avg_bp_faced AS VARCHAR) = 'nan' THEN NULL ELSE avg_bp_faced END) AS avg_bp_faced,
    (CASE WHEN CAST(avg_bp_saved AS VARCHAR) = 'nan' THEN NULL ELSE avg_bp_saved END) AS avg_bp_saved, (CASE WHEN CAST(relative_first_in AS VARCHAR) = 'nan' THEN NULL ELSE relative_first_in END) AS relative_first_in,
    (CASE WHEN CAST(relative_first_won AS VARCHAR) = 'nan' THEN NULL ELSE relative_first_won END) AS relative_first_won, (CASE WHEN CAST(relative_second_won AS VARCHAR) = 'nan' THEN NULL ELSE relative_second_won END) AS relative_second_won,
    (CASE WHEN CAST(relative_avg_ace AS VARCHAR) = 'nan' THEN NULL ELSE relative_avg_ace END) AS relative_avg_ace, (CASE WHEN CAST(relative_avg_df AS VARCHAR) = 'nan' THEN NULL ELSE relative_avg_df END) AS relative_avg_df,
    (CASE WHEN CAST(relative_bp_faced AS VARCHAR) = 'nan' THEN NULL ELSE relative_bp_faced END) AS relative_bp_faced, (CASE WHEN CAST(relative_bp_saved AS VARCHAR) = 'nan' THEN NULL ELSE relative_bp_saved END) AS relative_bp_saved,
    (CASE WHEN CAST(overall_wr AS VARCHAR) = 'nan' THEN NULL ELSE overall_wr END) AS overall_wr, (CASE WHEN CAST(hard_court_wr AS VARCHAR) = 'nan' THEN NULL ELSE hard_court_wr END) AS hard_court_wr,
    (CASE WHEN CAST(grass_court_wr AS VARCHAR) = 'nan' THEN NULL ELSE grass_court_wr END) AS grass_court_wr, (CASE WHEN CAST(clay_court_wr AS VARCHAR) = 'nan' THEN NULL ELSE clay_court_wr END) AS clay_court_wr,
    (CASE WHEN CAST(carpet_court_wr AS VARCHAR) = 'nan' THEN NULL ELSE carpet_court_wr END) AS carpet_court_wr
  FROM roster
),
by_name AS (
  SELECT * FROM roster_clean QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1
)
