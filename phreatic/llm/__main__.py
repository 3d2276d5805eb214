from phreatic.llm.cli import main

main()
